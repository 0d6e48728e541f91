"""Test data builders for small landed tables. All states, plants, addresses and values are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeworks.runtime import create_small_df
from galeworks.sources.landed import SCHEMAS, table_path

HOUR = timedelta(hours=1)
NAN, INF = float("nan"), float("inf")
AUGUST, SEPTEMBER, OCTOBER = (datetime(2026, month, 1, 3) for month in (8, 9, 10))


def make_df(spark, table, rows):
    return create_small_df(spark, rows, SCHEMAS[table])


def write_rows(path, table, rows):
    """Write rows to Parquet with a landed table's schema. Parsing the DDL needs an active session."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_data_folder(folder, **tables):
    for table, rows in tables.items():
        write_rows(table_path(folder, table), table, rows)
    return str(folder)


def with_row_numbers(rows, column, start=1):
    return [{column: row_number, **row} for row_number, row in enumerate(rows, start)]


def to_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_hour(state, date, speed=20.0, generation=40.0, **overrides):
    row = {
        "state": state,
        "date": date,
        "temperature_2m": 24.9,
        "wind_speed_100m": speed,
        "wind_direction_100m": 90.0,
        "wind_generation_mw": generation,
        "capacidade_mw": 100.0,
        "target_fc": generation and generation / 100,
    }
    return row | overrides


def make_wind_series(state, start, num_hours, seed=0, drift=0.0):
    """Build consecutive hourly rows whose generation follows a noisy power curve."""
    rng = np.random.default_rng(seed)
    steps = np.arange(num_hours)
    speeds = np.abs(
        25 + drift + 12 * np.sin(steps / 7) + rng.normal(0, 4, num_hours)
    ).round(1)
    generation = 100 / (1 + np.exp((25 - speeds) / 5)) + rng.normal(0, 2, num_hours)
    return [
        make_hour(
            state,
            start + int(step) * HOUR,
            float(speeds[step]),
            float(generation[step].clip(0, 100).round(1)),
            temperature_2m=round(rng.uniform(15, 32) + drift, 1),
            wind_direction_100m=float(rng.integers(0, 360 - 10 * drift)),
        )
        for step in steps
    ]


def make_reading(local_time, value, state="NORTE", **overrides):
    row = {
        "din_instante": str(local_time),
        "nom_estado": state,
        "nom_tipousina": "EOLIELÉTRICA",
        "plant_code": "P1",
        "val_geracao": value,
        "published_at": datetime(2026, 12, 2),
    }
    return row | overrides


def make_response(response_id, start, speeds, state="NORTE", **overrides):
    start_epoch = int(start.replace(tzinfo=UTC).timestamp())
    row = {
        "response_id": response_id,
        "state": state,
        "fetched_at": datetime(2026, 12, 2),
        "time_start": start_epoch,
        "time_end": start_epoch + 3600 * len(speeds),
        "step_seconds": 3600,
        "wind_speed_100m": speeds,
        "wind_direction_100m": [90.0] * len(speeds),
        "temperature_2m": [24.9] * len(speeds),
    }
    return row | overrides


def checkpoint(
    line_id, state="NORTE", since=datetime(2024, 1, 1), capacity=100.0, **overrides
):
    row = {
        "line_id": line_id,
        "state": state,
        "edition": line_id,
        "publication_date": since,
        "reference_date": since,
        "available_from": since,
        "capacity_mw": capacity,
        "source": "WIND_BULLETIN",
        "reported_reference_period": "2024-01",
        "date_basis": "publication_date_proxy",
        "source_url": "https://bulletins.example/1.pdf",
        "notes": "none",
    }
    return row | overrides


def model(state, version, intercept=0.5, terms=None, **overrides):
    terms = terms or {"wind_speed_100m": 0.0}
    row = {
        "state": state,
        "version": version,
        "run_id": f"{state}-{version}",
        "registered_at": AUGUST,
        "training_end": AUGUST - HOUR,
        "num_features": 9,
        "feature_names": list(terms),
        "weights": list(terms.values()),
        "intercept": intercept,
    }
    return row | overrides


def champion(state, version, **overrides):
    return {
        "state": state,
        "alias": "champion",
        "version": version,
        "set_at": AUGUST,
    } | overrides


def item(date, speed=20.0, **overrides):
    weather = {
        "wind_speed_100m": speed,
        "wind_direction_100m": 90.0,
        "temperature_2m": 24.9,
    }
    return {"date": date, **weather} | overrides


def make_request(batch_id, items, state="NORTE"):
    return {
        "batch_id": batch_id,
        "state": state,
        "received_at": OCTOBER,
        "predictions": items,
    }


def make_lake_object(key, content, **overrides):
    row = {
        "site": "source",
        "bucket": "lake",
        "object_key": key,
        "last_modified": OCTOBER,
        "content": content.encode() if isinstance(content, str) else content,
    }
    return row | overrides


def make_mixed_history():
    """Build histories for five states: one long, one short, one idle and two with minimal past data."""
    long_rows = make_wind_series("LONGO", AUGUST - 1500 * HOUR, 2400, seed=1)
    long_rows[5]["temperature_2m"], long_rows[9]["wind_speed_100m"] = -0.1, NAN
    long_rows[20]["wind_generation_mw"] = None
    del long_rows[300:330]
    short_rows = make_wind_series("CURTO", AUGUST - 200 * HOUR, 944, seed=2)
    idle_rows = [
        row | {"state": "PARADO", "wind_generation_mw": 0.0} for row in short_rows[150:]
    ]
    cold_start_rows = make_wind_series(
        "SEIS", AUGUST - 6 * HOUR, 750
    ) + make_wind_series("UM", AUGUST - HOUR, 745)
    reloaded_rows = [row | {"wind_generation_mw": 1.0} for row in long_rows[:50]]
    return with_row_numbers(
        long_rows + short_rows + idle_rows + cold_start_rows + reloaded_rows, "row_id"
    )
