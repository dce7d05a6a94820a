"""Find and remove personal data, and the terms that give it away.

Addresses and numbers are found by their form.  A term may reveal such an entity without being one: a
name that hardly occurs but next to one e-mail address says whose address it is.  The corpus tells
which terms do.  Every entity's surroundings are counted over all documents; a term is revealing when
it keeps turning up near the same entity in different surroundings, and most of its occurrences in the
whole corpus are there.  Revealing terms are replaced wherever they occur.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.common import map_texts, read_table
from pointframe.session import materialize

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# Digit runs are tried from their first digit only: from a later one they fail or succeed alike.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Terms are cut at any white space, as ``str.split`` does: names also stand next to no-break or ideographic spaces.
UNSPACED = re.compile(r"\S+")
#: Words on either side of an entity that count as its surroundings.
REACH = 5
#: Different surroundings in which a term has to appear near the entity.
MIN_CONTEXTS = 3
#: Share of a term's occurrences that are near the entity.
MIN_DISCLOSURE = 0.5
#: Terms looked up in one pass over the texts; more terms take more passes.
TERMS_PER_PASS = 200_000

EDGES = ".,;:!?()[]{}<>\"'`*_|"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


#: Characters of the longest word that can be a term.
LONGEST_TERM = 200


def luhn(digits: str) -> bool:
    odd, even = map(int, digits[-1::-2]), (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(odd) + sum(even)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every entity, by kind and then start."""
    found = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def term(word: str) -> str:
    return word.strip(EDGES).lower()


def surroundings(text: str) -> list[dict]:
    """For each entity, the terms among the ``REACH`` words before and after it, however far away they are."""
    out = []
    found = entities(text)
    starts, ends = array("q"), array("q")
    for word in UNSPACED.finditer(text) if found else ():
        starts.append(word.start())
        ends.append(word.end())
    # A word that long is no term, so it need not be copied for each entity in it.
    cut = lambda a, b: term(text[a:b]) if b - a <= LONGEST_TERM else ""
    for kind, start, end in found:
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        before = [cut(starts[i], min(ends[i], start)) for i in range(max(0, first - REACH), first)]
        after = [cut(max(starts[i], end), ends[i]) for i in range(last, min(len(ends), last + REACH))]
        terms = sorted({t for t in before + after if len(t) > 2 and not DIGIT.search(t) and "@" not in t})
        out.append({"entity": f"{kind}:{text[start:end].lower()}", "terms": terms, "context": " ".join(before + after)})
    return out


def passes(terms: DataFrame) -> Iterator[frozenset[str]]:
    """The column ``term`` in sets of about ``TERMS_PER_PASS``."""
    n = -(-terms.count() // TERMS_PER_PASS)
    for i in range(n):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(n)) == i)
        yield frozenset(r.term for r in part.select("term").toLocalIterator())


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame | None:
    """How often each of ``terms`` occurs in all texts."""
    total = None
    for wanted in passes(terms):
        shared = docs.sparkSession.sparkContext.broadcast(wanted)

        def make():
            look = shared.value
            return lambda text: (list(Counter(t for w in text.split() if (t := term(w)) in look).items()),)

        hits = map_texts(docs, "text", [], "hits array<struct<term: string, n: bigint>>", make)
        counts = hits.select(F.inline("hits")).groupBy("term").agg(F.sum("n").alias("everywhere"))
        total = counts if total is None else total.unionByName(counts)
    return total


def revealing_terms(docs: DataFrame) -> DataFrame:
    """Terms that give an entity away: ``term``, ``entity``, ``contexts`` and ``disclosure``.

    Copies of a document are one context, so a passage that is merely copied reveals nothing.
    """
    found = map_texts(
        docs,
        "text",
        [],
        "found array<struct<entity: string, terms: array<string>, context: string>>",
        lambda: lambda text: (surroundings(text),),
    )
    near = (
        found.select(F.inline("found"))
        .groupBy("entity", "terms", F.xxhash64("context").alias("context"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("entity", "context", "n", F.explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("nearby"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
    )
    near = materialize(near)
    counts = count_terms(docs, near.select("term").distinct())
    if counts is None:
        return near.select("term", "entity", "contexts", F.lit(0.0).alias("disclosure"))
    return (
        near.join(counts, "term")
        .withColumn("disclosure", F.col("nearby") / F.col("everywhere"))
        .where(F.col("disclosure") >= MIN_DISCLOSURE)
        .select("term", "entity", "contexts", "disclosure")
    )


def find_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (code points, end exclusive) of all that has to go.

    They come by kind and then start; terms are last.  A null text is empty and has none.
    """
    others = [c for c in docs.columns if c != "spans"]
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    keys = ("kind", "start", "end")
    out = map_texts(docs, "text", others, f"spans {spans}", lambda: lambda text: ([dict(zip(keys, e)) for e in entities(text)],))
    for wanted in passes(terms.select("term").distinct()):
        shared = docs.sparkSession.sparkContext.broadcast(wanted)

        def make():
            look = shared.value
            return lambda text: (
                [
                    {"kind": TERM, "start": m.start(), "end": m.end()}
                    for m in (UNSPACED.finditer(text) if any(term(w) in look for w in text.split()) else ())
                    if term(m[0]) in look
                ],
            )

        out = map_texts(out, "text", [*others, "spans"], f"more {spans}", make)
        out = out.withColumn("spans", F.concat("spans", "more")).drop("more")
    return out


def redacted(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            out += [text[done : s["start"]], f"[{s['kind'].upper()}]"]
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with entities and revealing terms replaced in ``text``.  Null texts stay null."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    spotted = find_spans(whole, materialize(revealing_terms(docs)))
    clean = F.udf(redacted, "string", useArrow=True)
    text = F.when(F.size("spans") > 0, clean("text", "spans")).otherwise(F.col("text"))
    return spotted.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's entities by kind and everything that has to go from its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spotted = find_spans(docs, materialize(revealing_terms(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return spotted.select(
        "doc_id",
        *(F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
