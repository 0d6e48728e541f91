"""Schemas and readers for the landed input tables.

A data directory contains one Parquet file or dataset per table, named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "plant_readings": """
        din_instante string, nom_estado string, nom_tipousina string, plant_code string,
        val_geracao string, published_at timestamp_ntz""",
    "weather_responses": """
        response_id bigint, state string, latitude double, longitude double,
        fetched_at timestamp_ntz, time_start bigint, time_end bigint, step_seconds int,
        wind_speed_100m array<double>, wind_direction_100m array<double>,
        temperature_2m array<double>""",
    "capacity_checkpoints": """
        line_id bigint, state string, edition int, publication_date timestamp_ntz,
        reference_date timestamp_ntz, available_from timestamp_ntz, capacity_mw double,
        source string, reported_reference_period string, date_basis string, source_url string,
        notes string""",
    "capacity_pages": """
        page_id bigint, fetched_at timestamp_ntz, page_offset int, body string""",
    "hourly_history": """
        row_id bigint, state string, date timestamp_ntz, temperature_2m double,
        wind_speed_100m double, wind_direction_100m double, wind_generation_mw double,
        capacidade_mw double, target_fc double""",
    "forecast_responses": """
        forecast_id bigint, state string, issued_at timestamp_ntz,
        hourly struct<time: array<string>, wind_speed_100m: array<double>,
                      wind_direction_100m: array<double>, temperature_2m: array<double>>""",
    "scoring_requests": """
        batch_id bigint, state string, received_at timestamp_ntz,
        predictions array<struct<date: string, wind_speed_100m: double,
                                 wind_direction_100m: double, temperature_2m: double>>""",
    "model_versions": """
        model_id bigint, state string, version string, run_id string,
        registered_at timestamp_ntz, training_end timestamp_ntz, num_features int,
        feature_names array<string>, weights array<double>, intercept double""",
    "alias_events": """
        event_id bigint, state string, alias string, version string, set_at timestamp_ntz""",
    "run_records": """
        record_id bigint, run_id string, kind string, name string, value_text string,
        value_num double, logged_at timestamp_ntz""",
    "probe_responses": """
        probe_id bigint, site string, item_no int, date timestamp_ntz, predicted_fc double,
        predicted_mw double""",
    "lake_objects": """
        site string, bucket string, object_key string, last_modified timestamp_ntz,
        content binary""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a landed table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
    """Stream the Parquet files under ``<landing_dir>/<table_name>``, regardless of file age."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
        f"{landing_dir}/{table_name}"
    )
