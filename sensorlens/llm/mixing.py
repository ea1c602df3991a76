"""Mix the sources of a corpus to target weights, repeating no text too often.

A budget of words is shared among the sources in proportion to their weights. A source can
give at most `max_epochs` times its own words: sources that would need more are clamped
there, and their excess goes to the others by weight, until no share is too large (capped
water-filling).

A source's target is met by whole repetitions of its documents and a fraction of one more.
For the fraction, documents are taken in the order of a seeded hash until the words suffice;
the document at that point gives only its first words. The point is found among ranges of the
hash first and then inside one range, so no source is ever sorted or gathered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.session import new_run_dir
from sensorlens.sources.tables import read_table

MAX_EPOCHS = 3.0
SEED = 1
#: A source is cut into 2**RANGE_BITS ranges of the hash; documents are ordered inside one of them.
RANGE_BITS = 16
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words, counted as the places where one begins after white space."""
    led = F.concat(F.lit(" "), text)
    return (F.length(led) - F.length(F.regexp_replace(led, f"[{SPACE}]([^{SPACE}])", "$1"))).cast("long")


def _written(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "mixing")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def share_budget(sources: DataFrame, max_epochs: float = MAX_EPOCHS, budget: float | None = None) -> DataFrame:
    """Add `target`, the words to take, to sources given as (source_size, weight, ...).

    The budget is the size of all sources unless given. Sources without words or without a
    positive weight get 0; if all others are clamped, part of the budget stays unused.
    """
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double")
    level, n_clamped = 0.0, -1
    while True:  # each turn clamps more sources or is the last
        clamped = cap <= weight * F.lit(level)
        found = sources.agg(
            F.count_if(clamped).alias("n"),
            F.sum(F.when(clamped, F.col("source_size"))).alias("size"),
            F.sum(F.when(~clamped, weight)).alias("weight"),
        ).first()
        if found["n"] == n_clamped or not found["weight"]:
            break
        n_clamped = found["n"]
        level = (budget - max_epochs * (found["size"] or 0)) / found["weight"]
    return sources.withColumn("target", F.least(cap, weight * F.lit(level)))


def _cut_points(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Where the last, partial repetition of each source ends: adds cut, its draw, and short of tied words there."""
    part = F.shiftright("draw", 64 - RANGE_BITS)

    def holding(sums: DataFrame, place: str) -> DataFrame:
        upto = F.sum("words").over(Window.partitionBy("source").orderBy(place))
        placed = sums.withColumn("upto", F.col("before") + upto).withColumn("before", F.col("upto") - F.col("words"))
        return placed.where((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("upto")))

    extra = sources.select(F.col("source").alias("s"), "extra", F.lit(0).cast("long").alias("before"))
    ranges = rows.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    found = holding(ranges.join(extra, F.col("source").eqNullSafe(F.col("s"))), "part")
    found = _written(found.select(F.col("source").alias("s"), F.col("part").alias("p"), "extra", "before"))
    inside = rows.join(found, F.col("source").eqNullSafe(F.col("s")) & (part == F.col("p")))
    draws = inside.groupBy("source", "draw", "extra", "before").agg(F.sum("size").alias("words"))
    ends = holding(draws, "draw").select(
        F.col("source").alias("s"), F.col("draw").alias("cut"), (F.col("extra") - F.col("before")).alias("short"), F.col("words").alias("tied")
    )
    return sources.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def _measured(documents: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    text = F.col(text_column).cast("string")
    return documents.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(word_count(text), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column).cast("string"), text).alias("draw"),
    )


def _taken(rows: DataFrame, measures: DataFrame, weights: DataFrame, max_epochs: float, budget: float | None) -> DataFrame:
    """Add source_size, target and taken to rows that have the columns of `measures`."""
    sizes = measures.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("s"), "weight")
    sources = _written(sizes.join(named, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"))
    words = F.round("target").cast("long")
    whole, extra = (F.try_divide(words, F.col("source_size")), words % F.nullif(F.col("source_size"), F.lit(0)))
    shared = share_budget(sources, max_epochs, budget).select(
        "source", "source_size", "target",
        F.coalesce(F.floor(whole), F.lit(0)).alias("whole"), F.coalesce(extra, F.lit(0)).alias("extra"),
    )
    plan = _written(_cut_points(measures, shared)).withColumnRenamed("source", "s")
    last = (
        F.when(F.col("draw") < F.col("cut"), F.col("size"))
        .when(F.col("draw") == F.col("cut"), F.floor(F.col("size") * F.col("short") / F.col("tied")))
        .otherwise(0)
    )
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("s")))
    return joined.select(*rows.columns, "source_size", "target", (F.col("size") * F.col("whole") + last).cast("long").alias("taken"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_epochs: float = MAX_EPOCHS,
    budget: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """(id, size, source_size, target, taken) for each row: words it has, and words the mix takes of it.

    `weights` has one row per source (source, weight); null names the documents without one.
    Null texts have no words. Repeated rows each count; those at the point where a source's
    target is reached give equal parts. The same rows and seed always give the same mix.
    """
    rows = _written(_measured(documents, id_column, text_column, source_column, seed).drop("row"))
    return _taken(rows, rows, weights, max_epochs, budget).select("id", "size", "source_size", "target", "taken")


def mixed_texts(
    documents: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_epochs: float = MAX_EPOCHS,
    budget: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """The mixed corpus itself: the documents, each as often as `mix_sources` takes it.

    All columns stay. Where a document gives only its first words, they are joined by spaces.
    """
    rows = _measured(documents, id_column, text_column, source_column, seed)
    taken = _taken(rows, _written(rows.drop("row")), weights, max_epochs, budget).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.col("row")[text_column].cast("string")
    words = F.split(F.regexp_replace(text, f"^[{SPACE}]+", ""), f"[{SPACE}]+")
    first = F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")
    kept = F.when(left < F.col("size"), first).otherwise(text)
    return copies.select(F.col("row").withField(f"`{text_column}`", kept).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the folder's documents: its sources, in order of their names, weigh 1, 2 and 3 in turn."""
    documents = read_table(spark, data_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))  # one row per source
    weights = documents.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    return mix_sources(documents, weights).withColumnRenamed("id", "doc_id")
