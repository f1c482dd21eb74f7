"""Dry-run reports on the rows an idempotent load would insert and why they count as new."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import row_digest
from quayside.operators.columns import align_columns, drop_columns
from quayside.operators.setops import count_copies, surplus_count
from quayside.operators.skew import lookup_join
from quayside.schemas import ARTIST_KEY, CATEGORY_COLUMN, LOAD_TIME_COLUMN
from quayside.scratch import materialize


def get_file_load_status(
    files: DataFrame, batch: DataFrame, table: DataFrame
) -> DataFrame:
    """Count each file's rows and how many would be new if only that file were loaded.

    ``batch`` contains the business rows of ``files``, each with its ``file_id``.
    """
    existing_df = align_columns(
        drop_columns(table, LOAD_TIME_COLUMN), batch.drop("file_id").schema
    )
    business_digest = row_digest(existing_df.schema).alias("business_row")
    incoming_counts_df = batch.groupBy("file_id", business_digest).agg(
        F.count("*").alias("in_file")
    )
    existing_counts_df = existing_df.groupBy(business_digest).agg(
        F.count("*").alias("in_table")
    )
    file_counts_df = (
        lookup_join(
            materialize(incoming_counts_df, "landed"),
            existing_counts_df,
            "business_row",
        )
        .groupBy("file_id")
        .agg(
            F.sum("in_file").alias("n_rows"),
            F.sum(surplus_count(F.col("in_file"), F.zeroifnull("in_table"))).alias(
                "new_rows"
            ),
        )
    )
    return files.join(file_counts_df, "file_id", "left").fillna(
        0, ["n_rows", "new_rows"]
    )


def classify_new_rows(
    batch: DataFrame, table: DataFrame, artist: str = ARTIST_KEY
) -> DataFrame:
    """Count a batch's new business rows by category and ``reason``.

    Each row gets the first reason that applies:

    - 'extra_copy': the table has an identical row, but fewer copies of it.
    - 'no_link': the artist key is null.
    - 'changed': the artist already exists in this category.
    - 'other_category': the artist exists only in other categories.
    - 'new_artist': the artist is not in the table.
    """
    existing_df = drop_columns(table, LOAD_TIME_COLUMN)
    projection = (
        row_digest(existing_df.schema).alias("business_row"),
        artist,
        CATEGORY_COLUMN,
    )
    incoming_df = align_columns(batch, existing_df.schema)
    counts_df = count_copies(
        incoming_df.select(*projection), existing_df.select(*projection)
    )
    exists_in_table = F.col("right_copies") > 0
    new_row_count = surplus_count(F.col("left_copies"), F.col("right_copies"))
    artist_counts_df = materialize(
        counts_df.groupBy(artist, CATEGORY_COLUMN).agg(
            F.sum(F.when(exists_in_table, new_row_count)).alias("extra_copies"),
            F.sum(F.when(~exists_in_table, new_row_count)).alias("unseen_rows"),
            F.bool_or(exists_in_table).alias("stored_here"),
        ),
        "artists",
    )

    known_artists_df = (
        artist_counts_df.filter("stored_here")
        .select(artist, F.lit(True).alias("known"))
        .distinct()
    )
    insert_counts_df = artist_counts_df.filter("extra_copies > 0 OR unseen_rows > 0")
    unseen_reason = (
        F.when(F.isnull(artist), "no_link")
        .when(F.col("stored_here"), "changed")
        .when(F.col("known"), "other_category")
        .otherwise("new_artist")
    )
    reasons = F.stack(
        F.lit(2), F.lit("extra_copy"), "extra_copies", unseen_reason, "unseen_rows"
    )
    return (
        lookup_join(insert_counts_df, known_artists_df, artist)
        .select(CATEGORY_COLUMN, reasons.alias("reason", "n_rows"))
        .filter("n_rows > 0")
        .groupBy(CATEGORY_COLUMN, "reason")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
