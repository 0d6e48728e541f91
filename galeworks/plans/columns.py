"""Column names and valid value ranges for the hourly tables."""

HOUR_KEY = ["state", "date"]
WEATHER_COLUMNS = ["temperature_2m", "wind_speed_100m", "wind_direction_100m"]
DERIVED_COLUMNS = [
    "wind_temp_ratio",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "wind_speed_roll_mean_3h",
]
GROUND_TRUTH_COLUMNS = ["wind_generation_mw", "capacidade_mw", "target_fc"]

FEATURE_COLUMNS = [*WEATHER_COLUMNS, *DERIVED_COLUMNS]
MEASUREMENT_COLUMNS = [*WEATHER_COLUMNS, *GROUND_TRUTH_COLUMNS]
GOLD_COLUMNS = [*HOUR_KEY, *WEATHER_COLUMNS, *GROUND_TRUTH_COLUMNS, *DERIVED_COLUMNS]

# Physical limits (inclusive). Scoring requests have stricter limits than observations.
WEATHER_RANGES = {
    "temperature_2m": (-50, 60),
    "wind_speed_100m": (0, 200),
    "wind_direction_100m": (0, 360),
}
REQUEST_RANGES = {
    "wind_speed_100m": (0, 150),
    "wind_direction_100m": (0, 360),
    "temperature_2m": (10, 45),
}
GENERATION_RANGE = (0, 30_000)
