"""Restore archived inputs to the directories and batches that the jobs consume in production.

Use this to reproduce a past run or backfill a new job. Rows are passed through unchanged, and
all files are written by the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    url_decode,
    url_encode,
    when,
)

from cellarbook.operators.combining import union_by_name
from cellarbook.operators.joins import broadcast_if_small
from cellarbook.session import create_scratch_folder, get_shuffle_partitions
from cellarbook.sources import executor_io
from cellarbook.sources.location import Location

DEFAULT_DELIVERIES = 3


def restore_text_files(files_df: DataFrame, output_dir: str | None = None) -> str:
    """Write archived ``file_name, content`` rows as files, by default to a new scratch directory.

    File names that are invalid in a path, or that Spark would treat as hidden, are URL-encoded.
    """
    spark = files_df.sparkSession
    target = Location(spark, output_dir or create_scratch_folder(spark, "files"))
    target.make_folder()
    encoded_name = regexp_replace(
        regexp_replace(url_encode("file_name"), r"^\.", "%2E"), "^_", "%5F"
    )
    encoded_df = files_df.where(col("file_name") != "").select(
        encoded_name.alias("file_name"), "content"
    )
    _run_writer(encoded_df, executor_io.text_file_writer(target.uri))
    return target.uri


def restore_catalog(products_df: DataFrame) -> str:
    """Write nested products to a new scratch directory as one or more JSON array files."""
    output_dir = create_scratch_folder(products_df.sparkSession, "catalog")
    json_df = products_df.select(to_json(struct("*")).alias("json"))
    _run_writer(json_df, executor_io.json_array_writer(output_dir, "skus_{}.json"))
    return output_dir


def restore_price_files(
    daily_df: DataFrame, catch_up_df: DataFrame, output_dir: str | None = None
) -> str:
    """Recreate the source files of archived price rows, by default in a new scratch directory.

    Names that do not match the price file pattern are encoded; :func:`original_file_name` decodes them. An empty
    feed produces an empty placeholder file that preserves its schema.
    """
    spark = daily_df.sparkSession
    name = col("file_name")
    target = Location(spark, output_dir or create_scratch_folder(spark, "prices"))
    encoded_name = format_string("market_prices_~%s.parquet", url_encode(name))
    prices_df = union_by_name(
        daily_df.withColumn("is_catch_up", lit(False)),
        catch_up_df.withColumnRenamed("timestamp", "time_text").withColumn(
            "is_catch_up", lit(True)
        ),
    ).withColumn(
        "file_name",
        when(name.rlike(r"\Amarket_prices_[\w.-]*\.parquet\z"), name).otherwise(
            encoded_name
        ),
    )
    sorted_df = prices_df.repartition(
        get_shuffle_partitions(spark), name
    ).sortWithinPartitions(name, desc("is_catch_up"))
    result_df = sorted_df.mapInArrow(
        executor_io.price_file_writer(target.uri), executor_io.PRICE_WRITE_RESULT_SCHEMA
    )
    catch_up_flags = {is_catch_up for (is_catch_up,) in result_df.collect()}

    for is_catch_up, feed_df, label in [
        (False, daily_df, "daily"),
        (True, catch_up_df, "catch_up"),
    ]:
        placeholder = target / f"market_prices_~no_{label}_rows~.parquet"
        if is_catch_up not in catch_up_flags and not placeholder.exists():
            staging_dir = (
                Location(spark, create_scratch_folder(spark, "price-parts")) / label
            )
            feed_df.drop("file_name").limit(0).write.parquet(staging_dir.uri)
            (staging_dir / staging_dir.first_match("part-*")).move_to(placeholder)
    return target.uri


def update_price_files(
    daily_df: DataFrame, catch_up_df: DataFrame, is_new: Column, output_dir: str
) -> None:
    """Add new rows to a directory where all other rows are already restored, fully rewriting each affected file."""
    names_df = union_by_name(
        *(
            df.where(is_new).select(col("file_name").alias("_new"))
            for df in (daily_df, catch_up_df)
        )
    )
    affected_df = broadcast_if_small(names_df.distinct())
    join_condition = col("file_name").eqNullSafe(col("_new"))
    restore_price_files(
        *(
            df.join(affected_df, join_condition, "left_semi")
            for df in (daily_df, catch_up_df)
        ),
        output_dir,
    )


def original_file_name(file_name: Column) -> Column:
    """Return the archived name of a file written by :func:`restore_price_files`."""
    pattern = r"\Amarket_prices_~(.*)\.parquet\z"
    return when(
        file_name.rlike(pattern), url_decode(regexp_extract(file_name, pattern, 1))
    ).otherwise(file_name)


def split_deliveries(
    dfs: Sequence[DataFrame],
    n_batches: int = DEFAULT_DELIVERIES,
    by: str = "received_at",
) -> list[list[DataFrame]]:
    """Split ``dfs`` into batches of similar size, using shared quantile boundaries on the column ``by``.

    Returns the batches in ascending order, each with one DataFrame per input. Rows with equal values stay in the
    same batch, so a batch may be empty.
    """
    values_df = union_by_name(*(df.select(by) for df in dfs))
    probabilities = [i / n_batches for i in range(n_batches)]
    quantiles = (
        values_df.agg(
            percentile_approx(by, probabilities, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    boundaries = [
        lit(quantile).cast(values_df.schema[by].dataType) for quantile in quantiles[1:]
    ]
    lower_filters = [lit(True), *(col(by) > boundary for boundary in boundaries)]
    upper_filters = [*(col(by) <= boundary for boundary in boundaries), lit(True)]
    return [
        [df.where(lower & upper) for df in dfs]
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def _run_writer(df: DataFrame, writer: executor_io.BatchFunction) -> None:
    """Run ``writer`` over ``df``. Writes are idempotent, so task retries after executor loss are safe."""
    df.mapInArrow(writer, executor_io.WRITE_RESULT_SCHEMA).write.format("noop").mode(
        "append"
    ).save()
