"""Document fingerprints by winnowing, in Spark expressions alone.

White space is left out, and every run of 16 characters that remains is hashed, from
each character on, so that what is put in front doesn't change the hashes behind it in
any script.  From every 32 hashes in a row the smallest is selected, the rightmost one
of equals.  Any passage of 47 characters that two texts share therefore leaves at
least one selected hash in both.  A fingerprint lists the selected hashes with their
places.

Every text is hashed once.  An edited version shares its beginning with the text, so only
the windows that reach into the changed part are selected from anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.tables import keep, read_table

SPACE = r"[\x20\x09-\x0D]+"
#: Characters hashed together and hashes per window.
GRAM = 16
WINDOW = 32

#: Selected values hold a 32-bit hash above so many bits for the place, counted backwards.
_PLACE_BITS = 31
_LAST_PLACE = (1 << _PLACE_BITS) - 1


def _least(values: str, count: int, distance: int) -> Column:
    """The least of every element and the next ``count - 1`` that stand ``distance`` apart, as far as there are any."""
    return F.transform(values, lambda v, i: F.least(v, *[F.get(values, i + k * distance) for k in range(1, count)]))


def _dense(text: str | Column) -> Column:
    return F.regexp_replace(text, SPACE, "")


def _place(value: Column) -> Column:
    return _LAST_PLACE - value.bitwiseAND(F.lit(_LAST_PLACE))


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, not once per element of the arrays that ``then`` goes through."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def winnow(df: DataFrame, dense: Column, into: str, start: Column | None = None) -> DataFrame:
    """``df`` with the selected values of the text ``dense``, free of white space, as the array ``into``.

    A text of fewer characters than a run is one run, one of fewer hashes than a
    window is one window, and an empty one selects nothing.  Places count from
    ``start``, by default 0, and ascend.
    """
    start = F.lit(0) if start is None else start

    def values(grams: Column) -> Callable[[Column], Column]:
        high = lambda gram: F.shiftleft(F.xxhash64(gram).bitwiseAND(F.lit(0xFFFFFFFF)), _PLACE_BITS)
        return lambda last: F.transform(grams, lambda gram, place: high(gram).bitwiseOR(last - place))

    df = df.withColumn("_dense", dense)
    # The look ahead takes a run, and the match itself one character.
    runs = F.regexp_extract_all("_dense", F.lit(rf"(?s)(?=(.{{{GRAM}}}))."), F.lit(1))
    short = F.length("_dense").between(1, GRAM - 1)
    grams = F.when(short, F.array("_dense")).otherwise(runs)
    df = df.withColumn("_values", _given((F.lit(_LAST_PLACE) - start).cast("bigint"), values(grams)))
    df = df.withColumn("_few", _least("_values", 4, 1))
    df = df.withColumn("_all", _least("_few", WINDOW // 4, 4))
    windows = F.slice("_all", F.lit(1), F.greatest(F.lit(1), F.size("_all") - (WINDOW - 1)))
    return df.withColumn(into, F.array_distinct(windows)).drop("_dense", "_values", "_few", "_all")


def winnow_edited(df: DataFrame, selected: str, same: Column, changed: Column, into: str) -> DataFrame:
    """``df`` with the selected values of the text ``same`` followed by ``changed``.

    ``selected`` holds those of a text that begins with ``same``.  The last window that
    lies within ``same`` selects alike in both texts.  Selected places never go back from
    one window to the next, so what comes before that window's choice stays.
    """
    reach = GRAM + WINDOW - 1
    df = df.withColumn("_same", _dense(same))
    start = F.greatest(F.lit(0), F.length("_same") - reach)
    rest = F.concat(F.expr(f"right(_same, {reach})"), _dense(changed))
    df = winnow(df, rest, "_rest", start)
    before = _given(_place(F.get("_rest", F.lit(0))), lambda first: F.filter(selected, lambda v: _place(v) < first))
    whole = F.length("_same") >= reach
    return df.withColumn(into, F.when(whole, F.concat(before, "_rest")).otherwise(F.col("_rest"))).drop("_same", "_rest")


def printed(selected: str) -> Column:
    """A fingerprint as text: ``hash@place``, separated by spaces."""
    one = lambda v: F.concat(F.hex(F.shiftright(v, _PLACE_BITS)), F.lit("@"), _place(v).cast("string"))
    return F.array_join(F.transform(selected, one), " ")


def hashes(selected: str) -> Column:
    """The distinct 32-bit hashes of a fingerprint, moved into the range of an int."""
    return F.array_distinct(F.transform(selected, lambda v: (F.shiftright(v, _PLACE_BITS) - (1 << 31)).cast("int")))


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 for two empty ones."""
    every = F.size(F.array_union(a, b))
    return F.when(every > 0, F.size(F.array_intersect(a, b)) / every).otherwise(F.lit(1.0))


def next_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per ``doc_id`` the one before it in ascending order, and that one's length; the first follows the last."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("length"))
    parts = keep(spark, ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids")
    # Within a part by a window; the first of a part follows the last of the part before.
    last = parts.groupBy("part").agg(F.max(F.struct("doc_id", "length")).alias("last"))
    around = Window.partitionBy().orderBy("part")
    everywhere = Window.partitionBy()
    before = F.coalesce(F.lag("last").over(around), F.max("last").over(everywhere))
    ends = last.select("part", before.alias("before"))
    own = F.lag(F.struct("doc_id", "length")).over(Window.partitionBy("part").orderBy("doc_id"))
    ordered = parts.withColumn("own", own).join(ends, "part").withColumn("previous", F.coalesce("own", "before"))
    return keep(spark, ordered.select("doc_id", "previous.doc_id", "previous.length").toDF("doc_id", "previous_id", "previous_length"), "order")


def fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    The edited text has its last quarter replaced by the start of the next
    document, by ascending ``doc_id``; the first follows the last.  Returns per row
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness ``near_edited`` of the text's
    fingerprint to the edited text's, and ``near_next`` to the next document's.

    A null text counts as empty, and an empty text has an empty fingerprint.  A row
    without ``doc_id`` has no next document: its text loses its last quarter, and it
    is compared with an empty text.  Of rows that repeat a ``doc_id``, the smallest
    text counts as the next document.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = next_documents(spark, docs)
    docs = winnow(docs, _dense("text"), "selected")
    named = docs.where("doc_id is not null")
    # Both joins merge by doc_id, so that one shuffle of the hashed texts serves them.
    follows = named.join(order.hint("merge"), "doc_id").select(
        F.col("previous_id").alias("doc_id"),
        F.struct(F.expr("left(text, floor(previous_length / 4))").alias("start"), hashes("selected").alias("hashes")).alias("next"),
    )
    follows = follows.groupBy("doc_id").agg(F.min("next").alias("next"))
    rows = named.join(follows.hint("merge"), "doc_id", "left")
    rows = rows.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    rows = rows.withColumn("n_chars", F.length("text").cast("bigint"))
    rows = rows.withColumns(
        {
            "same": F.expr("left(text, n_chars - floor(n_chars / 4))"),
            "changed": F.expr("left(coalesce(next.start, ''), floor(n_chars / 4))"),
        }
    )
    rows = winnow_edited(rows, "selected", F.col("same"), F.col("changed"), "edited_selected")
    rows = rows.withColumns(
        {
            "own": hashes("selected"),
            "edited": hashes("edited_selected"),
            "following": F.coalesce("next.hashes", F.array().cast("array<int>")),
        }
    )
    return rows.select(
        F.col("doc_id").cast("bigint"),
        "n_chars",
        F.sha2(F.concat("same", "changed"), 256).alias("edited_sha256"),
        printed("selected").alias("fingerprint"),
        printed("edited_selected").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all ``documents``."""
    return fingerprints(spark, read_table(spark, tables, "documents"))
