"""Queries that round-trip data through CSV and parse recommendation lists saved as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from venuelens.operators import saved_lists
from venuelens.plans.inputs import output_path, read_ratings
from venuelens.plans.shared_sql import RATINGS_CTE
from venuelens.sources.csv_files import read_csv, read_headerless_csv, write_csv
from venuelens.sources.tables import read_table, table_path
from venuelens.sources.text_files import read_saved_lists


def review_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reviews as CSV and reload them, inferring types for non-string columns only."""
    reviews = read_table(spark, data_dir, "reviews")
    path = output_path(spark, "reviews-csv")
    write_csv(reviews, path)
    text_columns = [name for name, data_type in reviews.dtypes if data_type == "string"]
    reloaded = read_csv(spark, path, text_columns)
    # Schema inference reads an all-null numeric column as a string.
    mismatched = set(reviews.dtypes) - set(reloaded.dtypes)
    all_null = {
        name: dtype
        for name, dtype in mismatched
        if reloaded.filter(isnotnull(name)).isEmpty()
    }
    return reloaded.withColumns(
        {name: col(name).cast(dtype) for name, dtype in all_null.items()}
    )


REVIEW_CSV_RELOAD_SQL = """
SELECT nullif(review_id, '') AS review_id, nullif(user_id, '') AS user_id,
       nullif(business_id, '') AS business_id, stars, useful, funny, cool,
       nullif(text, '') AS text, nullif(date, '') AS date
FROM reviews"""


def headerless_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings as headerless CSV and reload them by column position."""
    ratings = read_ratings(spark, data_dir).drop("review_id")
    path = output_path(spark, "ratings-csv")
    write_csv(ratings, path, header=False)
    return read_headerless_csv(spark, path, ratings.schema)


HEADERLESS_RATINGS_LOAD_SQL = f"""
WITH {RATINGS_CTE}
SELECT nullif(user_id, '') AS user_id, nullif(business_id, '') AS business_id, stars FROM ratings"""


def _read_saved_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_saved_lists(spark, table_path(data_dir, "saved_lists"))


def saved_list_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the brackets and ``WrappedArray`` from every saved recommendation line."""
    return saved_lists.clean_lines(_read_saved_lists(spark, data_dir))


SAVED_LIST_CLEANUP_SQL = r"""
SELECT line_id, folder, cleaned FROM (
    SELECT *, '^[\x00-\x20]+|[\x00-\x20]+$' AS padding,
           translate(regexp_replace(line, padding, '', 'g'), '[]', '') AS bare,
           replace(regexp_replace(bare, padding, '', 'g'), '()', '') AS filled,
           replace(regexp_replace(filled, padding, '', 'g'), 'WrappedArray', '') AS cleaned
    FROM saved_lists)"""

_PAIR_PATTERN = r"\[\d{1,18},-?\d+(\.\d+)?([eE][-+]?\d+)?\]"
_COMPLETE_LISTS_CTE = rf"""
lists AS (
    SELECT line_id, folder, regexp_extract(line, '\d+')::BIGINT AS subject_idx,
           regexp_extract_all(line, '{_PAIR_PATTERN}') AS pairs
    FROM saved_lists
    WHERE regexp_full_match(
        line, '[ \t]*\[\d{{1,18}},WrappedArray\(({_PAIR_PATTERN}(, {_PAIR_PATTERN})*)?\)\][ \t]*'))"""


def saved_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the subject, rank, target and score from every well-formed saved line."""
    return saved_lists.parse_list_entries(_read_saved_lists(spark, data_dir))


SAVED_LIST_ENTRIES_SQL = f"""
WITH {_COMPLETE_LISTS_CTE}
SELECT line_id, folder, subject_idx, rank::INT AS rank,
       split_part(trim(pair, '[]'), ',', 1)::BIGINT AS target_idx,
       split_part(trim(pair, '[]'), ',', 2)::DOUBLE AS score
FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS rank FROM lists)"""


def saved_list_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the well-formed saved lists as JSON lines, with one directory per subject type."""
    json_lists = saved_lists.lists_as_json(_read_saved_lists(spark, data_dir))
    saved_lists.write_json_lists(json_lists, output_path(spark, "lists-json"))
    return json_lists
