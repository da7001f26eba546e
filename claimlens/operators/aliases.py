"""Names that are spelled almost alike, as suggestions for the alias lists.

Two names may differ by a tenth of the longer one's length. Cut into one piece more than they may
differ in, the longer name shares a whole piece with the other, in nearly the same place. So names
meet on such pieces, and only those that do are compared: no alike pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.components import connected

#: Characters of the longer name for each allowed edit.
CHARACTERS_PER_EDIT = 10


def _edits(length: Column) -> Column:
    return F.floor(length / CHARACTERS_PER_EDIT).cast("int")


def _piece(text: Column, length: Column, k: Column, shift: Column) -> Column:
    """Key of the k-th piece of a name of ``length``, as ``text`` has it ``shift`` places further on."""
    pieces = _edits(length) + 1
    start, end = F.floor(length * k / pieces).cast("int"), F.floor(length * (k + 1) / pieces).cast("int")
    at = start + shift
    return F.when((at >= 0) & (at + end - start <= F.char_length(text)), F.xxhash64(length, k, F.substring(text, at + 1, end - start)))


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs of different upper-cased names of a field that are alike: field, a and b.

    Reads field and folded, each pair of them once.
    """
    text = F.col("folded")
    length = F.char_length(text)
    zero = F.lit(0)
    own = names.select("field", text.alias("a"), F.explode(F.transform(F.sequence(zero, _edits(length)), lambda k: _piece(text, length, k, zero))).alias("piece"))
    # A name that is d shorter than the longer one can have lost at most d characters.
    longest = F.floor(length * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)).cast("int") + 1
    partners = names.withColumn("length", F.explode(F.sequence(length, longest))).where(F.col("length") - length <= _edits(F.col("length")))
    places = partners.withColumn("k", F.explode(F.sequence(zero, _edits(F.col("length"))))).withColumn(
        "shift", F.explode(F.sequence(-_edits(F.col("length")), _edits(F.col("length"))))
    )
    other = places.select("field", text.alias("b"), _piece(text, F.col("length"), F.col("k"), F.col("shift")).alias("piece")).where("piece IS NOT NULL").distinct()
    met = own.join(other, ["field", "piece"]).where("a <> b").select("field", "a", "b").distinct()
    most = _edits(F.greatest(F.char_length("a"), F.char_length("b")))
    return met.where(F.levenshtein("a", "b") <= most)


def alias_candidates(clean: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Groups of alike names in each of ``fields``: field, name, suggested and rows.

    ``suggested`` is the group's name with the most rows, ties by code point. Names that differ only
    in case are always alike; names without a like one are left out.
    """
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in fields]))
    names = clean.select(values).where("name IS NOT NULL").groupBy("field", "name").agg(F.count(F.lit(1)).alias("rows")).withColumn("folded", F.upper("name"))
    pairs = alike_names(names.select("field", "folded").distinct())
    groups = connected(pairs.select(F.struct("field", F.col("a").alias("folded")).alias("a"), F.struct("field", F.col("b").alias("folded")).alias("b")))
    own = F.struct("field", "folded")
    placed = names.withColumn("node", own).join(groups, "node", "left").withColumn("component", F.coalesce("component", own))
    best = placed.groupBy("component").agg(F.min(F.struct((-F.col("rows")).alias("order"), "name")).alias("best"), F.count(F.lit(1)).alias("names"))
    return placed.join(best.where("names > 1"), "component").select("field", "name", F.col("best.name").alias("suggested"), "rows")
