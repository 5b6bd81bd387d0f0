"""Job that generates a synthetic log from a template as input for the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from logstrata.operators.amplify import amplify
from logstrata.plans.steps import step
from logstrata.sources.log_files import append_lines
from logstrata.sources.scratch import output_folder
from logstrata.sources.tables import read_table


def write_amplified(
    template: DataFrame, log_folder: str, thousands: int, seed: int
) -> DataFrame:
    """Append ``thousands * 1000`` variations of the template to a log folder and return them."""
    with step("amplify the template"):
        lines = amplify(template, thousands * 1000, seed)
        append_lines(lines, log_folder)
    return lines


def amplify_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thousands: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Generate a large log from the template, varying methods, timestamps and IP addresses."""
    template = read_table(spark, data_dir, "template_lines")
    log_folder = f"{output_folder(spark, out_dir, 'amplified')}/logs"
    return write_amplified(template, log_folder, thousands, seed)
