"""Secrets in documents, told apart by how many owners hold the same value.

A password in a tutorial is copied into many repositories; a live credential stays with its owner.
So the values found are counted over the whole corpus by distinct repositories and owners, and each
span is labelled by that frequency.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import checkpointed

#: Kind, pattern, the group with the secret value, and the least length of that value.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: A value that this many owners hold is a copied example.
COPIED_OWNERS = 3
#: Matches whose lengths are added up at once.
BLOCK_MATCHES = 256

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sums_before(sizes: Column, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """`use` of a function that gives the sum of the first i sizes.

    The sums of whole blocks are known, so each call adds up less than a block.
    """
    total = lambda part: F.aggregate(part, F.lit(0), lambda at, x: at + x)
    block = lambda i: F.floor(i / BLOCK_MATCHES).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), block(F.size(sizes))), lambda b: total(F.slice(sizes, b * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES))))
    starts = _with(blocks, lambda sums: F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))))
    return _with(starts, lambda known: use(lambda i: F.get(known, block(i)) + total(F.slice(sizes, block(i) * BLOCK_MATCHES + 1, i % BLOCK_MATCHES))))


def _spans_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one kind. The gaps between matches and the matches' lengths add up to their places."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length).alias("length"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def placed(matches: Column) -> Column:
        def span(before: Callable[[Column], Column]) -> Column:
            return F.transform(matches, lambda x, i: F.struct((before(i) + x["gap"]).alias("start"), x["length"].alias("length"), x["value"].alias("value")))

        return _with(F.transform(matches, lambda x: x["gap"] + F.coalesce(x["length"], F.lit(0))), lambda sizes: _sums_before(sizes, span))

    def labelled(x: Column) -> Column:
        return F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), (x["start"] + x["length"]).alias("end"), F.lit(kind).alias("kind"), F.sha2(x["value"], 256).alias("value")
        )

    spans = F.transform(F.filter(_with(found, placed), lambda x: F.char_length(x["value"]) >= least), labelled)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def secret_spans(text: Column) -> Column:
    """All spans in a text, by start, then kind; start and end are code points, end exclusive.

    Matches of a kind are taken leftmost first and don't overlap. Those with a short value are
    dropped only after that, so they still use up their text. `value` is the SHA-256 of the secret.
    """
    return F.array_sort(F.concat(*[_spans_of(text, rank, *pattern) for rank, pattern in enumerate(PATTERNS)]))


def find_secrets(documents: DataFrame, repository: str = "source", owner: str = "source", copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """Spans of secrets in every document, each labelled `live` or `copied`.

    Reads doc_id, text and the columns that name a document's repository and owner. Returns doc_id,
    spans (array of start, end, kind, value and live) and one row for each row of `documents`. A
    value held by fewer than `copied_owners` distinct owners and repositories is live. Null counts
    as one owner. A null or empty text has no spans. Repeated rows each give a row and count as one
    owner. An empty table gives an empty result.
    """
    found = checkpointed(
        documents.select("doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), secret_spans(F.coalesce("text", F.lit(""))).alias("spans"))
    )
    holders = found.select("repository", "owner", F.explode(F.array_distinct("spans.value")).alias("value")).distinct()
    copied = (
        holders.groupBy("value")
        .agg(F.count_distinct(F.coalesce("repository", F.lit(""))).alias("repositories"), F.count_distinct(F.coalesce("owner", F.lit(""))).alias("owners"))
        .where((F.col("owners") >= copied_owners) | (F.col("repositories") >= copied_owners))
    )
    examples = (
        found.select("doc_id", F.explode(F.array_distinct("spans.value")).alias("value"))
        .distinct()
        .join(copied, "value", "left_semi")
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.collect_set("value").alias("examples"))
    )
    known = F.coalesce("examples", F.array().cast("array<string>"))
    return found.join(examples, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left").select(
        "doc_id",
        F.transform(
            "spans", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"), x["value"].alias("value"), (~F.array_contains(known, x["value"])).alias("live"))
        ).alias("spans"),
    )


def redact_live_secrets(documents: DataFrame, mark: str = "[secret]", **options) -> DataFrame:
    """`documents` with every live secret's span replaced by `mark`; all rows and columns stay.

    Texts without a live secret stay as they are, null included. n_chars, if there, follows the
    text. Overlapping spans are replaced together.
    """
    live = (
        find_secrets(documents, **options)
        .select(F.col("doc_id").alias("of_doc"), F.filter("spans", lambda x: x["live"]).alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("of_doc")
        .agg(F.first("spans").alias("live_spans"))
    )

    text = F.col("row.text")

    def replaced(state: Column, x: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], x["end"]).alias("at"),
            F.when(x["start"] >= state["at"], F.concat(state["text"], kept, F.lit(mark))).otherwise(state["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    redacted = F.aggregate("live_spans", start, replaced, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.char_length(text))))
    joined = documents.select(F.struct("*").alias("row")).join(live, F.col("row.doc_id").eqNullSafe(F.col("of_doc")), "left").withColumn("redacted", F.when(F.col("live_spans").isNotNull(), redacted))
    changed = {"text": F.coalesce("redacted", text)}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.coalesce(F.char_length("redacted"), F.col("row.n_chars")).cast(documents.schema["n_chars"].dataType)
    return joined.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
