"""IP address parsing, IP range auditing and country lookup queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import geolocation
from riskloom.queries import inputs
from riskloom.runtime import checkpoint, get_output_path
from riskloom.sources.csv_tables import read_csv, with_file_position, write_csv
from riskloom.sources.schemas import ENRICHED_PURCHASES
from riskloom.sources.tables import read_table


def prepare_ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sorted numeric IP lookup table, flagging overridden, inverted or overlapping ranges."""
    return geolocation.audit_ranges(read_table(spark, folder, "ip_ranges"))


def ip_address_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a lossless, sortable 128-bit key for each distinct IPv4 or IPv6 string in the purchases."""
    return geolocation.address_keys(read_table(spark, folder, "shop_purchases"))


def enrich_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the cleaned purchases with the country of their IP address."""
    return inputs.load_enriched_purchases(spark, folder)


def geolocate_dual_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the country of each raw purchase, supporting both IPv4 and IPv6 addresses."""
    geolocated_df = geolocation.locate_dual_stack(
        _load_ip_addresses(spark, folder), read_table(spark, folder, "ip_ranges")
    )
    return geolocated_df.drop("ip_address")


def geolocate_numeric_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each raw purchase's country with and without parsing numeric strings as IP addresses."""
    return geolocation.compare_numeric_reading(
        _load_ip_addresses(spark, folder), read_table(spark, folder, "ip_ranges")
    )


def geolocation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases by country lookup outcome, breaking down unmatched purchases by reason."""
    return geolocation.lookup_coverage(
        inputs.load_cleaned_purchases(spark, folder),
        read_table(spark, folder, "ip_ranges"),
    )


def export_enriched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched purchases as CSV sorted by IP address, then read them back and return them."""
    enriched_df = checkpoint(inputs.load_enriched_purchases(spark, folder))
    path = write_csv(
        enriched_df,
        get_output_path(spark, "export_enriched_csv"),
        "enriched_purchases",
        order=["ip_int", "row_id"],
    )
    return with_file_position(
        read_csv(spark, path, ENRICHED_PURCHASES), "sort_position"
    )


def _load_ip_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.load_purchases(spark, folder).select("row_id", "ip_address")
