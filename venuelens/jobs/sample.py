"""Export a small random sample of the reviews for use in other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from venuelens.operators.sampling import DEFAULT_SEED, random_sample
from venuelens.sources.csv_files import write_csv
from venuelens.sources.json_lines import read_entity
from venuelens.sources.scratch import materialize
from venuelens.sources.tables import require_path_absent


def export_sample(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fraction: float = 0.001,
    seed: int = DEFAULT_SEED,
    files: int = 1,
    all_fields: bool = False,
) -> DataFrame:
    """Export a random sample of the reviews to a new directory, as CSV with a header.

    The sample is drawn in parallel and materialized, so the returned rows match the export exactly.
    Increase ``files`` if the sample is too large for one file. With ``all_fields``, input fields
    not declared in the schema are also exported, with nested fields serialized as JSON.
    """
    require_path_absent(spark, output_path)
    reviews_df = read_entity(spark, input_path, "reviews", infer=all_fields)
    nested_columns = [name for name, data_type in reviews_df.dtypes if "<" in data_type]
    reviews_df = reviews_df.withColumns(
        {name: to_json(struct("*")[name]) for name in nested_columns}
    )
    sample_df = materialize(random_sample(reviews_df, fraction, seed), "sample")
    write_csv(sample_df, output_path, files=files)
    return sample_df
