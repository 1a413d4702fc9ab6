"""Table schemas and the domain constants every job shares."""

from __future__ import annotations

from pyspark.sql import types as T

# Sensor channels in catalog order: visible, two infrared bands, radar (vil), lightning.
CHANNELS = ("vis", "ir069", "ir107", "vil", "lght")
# Channels stored as decoded raster frames.
RASTER_CHANNELS = ("vis", "ir069", "ir107", "vil")

# Every event is a sequence of 49 frames, 300 s apart, frame 24 at the catalog time.
FRAME_COUNT = 49
FRAME_STEP_S = 300
CENTER_FRAME = 24

# Side of the gridded lightning frame.
LIGHTNING_GRID = 48

# Nowcast windows: 13 input frames, 12 target frames.
N_IN = 13
N_OUT = 12

# Events at or before this instant are training data, later ones test data.
TRAIN_CUTOFF = "2019-06-01 00:00:00"

# Z-score constants (shift, scale) per channel, as the forecast models expect them.
ZSCORE = {
    "vil": (33.44, 47.54),
    "ir069": (-3683.58, 1174.68),
    "ir107": (-1552.80, 2562.43),
    "lght": (0.02990, 0.60517),
}

# Edges of the standard radar (vil) colour scale.
RADAR_EDGES = (0, 16, 31, 59, 74, 100, 133, 160, 181, 219, 255)

# Radar value at or above which a pixel counts as an event when verifying forecasts.
EVENT_THRESHOLD = 74.0

# Smoothing term of the per-lead ratio scores.
EPS = 1e-6

CATALOG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_index", T.LongType()),
        T.StructField("img_type", T.StringType()),
        T.StructField("time_utc", T.TimestampNTZType()),
        T.StructField("minute_offsets", T.StringType()),
        T.StructField("episode_id", T.DoubleType()),
        T.StructField("event_id", T.DoubleType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("llcrnrlat", T.DoubleType()),
        T.StructField("llcrnrlon", T.DoubleType()),
        T.StructField("urcrnrlat", T.DoubleType()),
        T.StructField("urcrnrlon", T.DoubleType()),
        T.StructField("proj", T.StringType()),
        T.StructField("size_x", T.LongType()),
        T.StructField("size_y", T.LongType()),
        T.StructField("height_m", T.DoubleType()),
        T.StructField("width_m", T.DoubleType()),
        T.StructField("data_min", T.DoubleType()),
        T.StructField("data_max", T.DoubleType()),
        T.StructField("pct_missing", T.DoubleType()),
    ]
)

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()

# Storm report details, 51 columns in source order.
STORM_REPORTS = T.StructType(
    [
        T.StructField(name, typ)
        for name, typ in [
            ("begin_yearmonth", _L), ("begin_day", _L), ("begin_time", _L),
            ("end_yearmonth", _L), ("end_day", _L), ("end_time", _L),
            ("episode_id", _L), ("event_id", _L), ("state", _S), ("state_fips", _D),
            ("year", _L), ("month_name", _S), ("event_type", _S), ("cz_type", _S),
            ("cz_fips", _D), ("cz_name", _S), ("wfo", _S), ("begin_date_time", _S),
            ("cz_timezone", _S), ("end_date_time", _S), ("injuries_direct", _D),
            ("injuries_indirect", _D), ("deaths_direct", _D), ("deaths_indirect", _D),
            ("damage_property", _S), ("damage_crops", _S), ("source", _S),
            ("magnitude", _D), ("magnitude_type", _S), ("flood_cause", _S),
            ("category", _D), ("tor_f_scale", _S), ("tor_length", _D), ("tor_width", _D),
            ("tor_other_wfo", _S), ("tor_other_cz_state", _S), ("tor_other_cz_fips", _D),
            ("tor_other_cz_name", _S), ("begin_range", _D), ("begin_azimuth", _S),
            ("begin_location", _S), ("end_range", _D), ("end_azimuth", _S),
            ("end_location", _S), ("begin_lat", _D), ("begin_lon", _D), ("end_lat", _D),
            ("end_lon", _D), ("episode_narrative", _S), ("event_narrative", _S),
            ("data_source", _S),
        ]
    ]
)

# Report columns carried into the enriched table, in order (coordinates become WKT points).
REPORT_KEPT = [
    "state", "state_fips", "cz_type", "cz_fips", "cz_name", "wfo", "cz_timezone",
    "injuries_direct", "injuries_indirect", "deaths_direct", "deaths_indirect",
    "damage_property", "damage_crops", "source", "magnitude", "magnitude_type",
    "flood_cause", "category", "tor_f_scale", "tor_length", "tor_width", "tor_other_wfo",
    "tor_other_cz_state", "tor_other_cz_fips", "tor_other_cz_name", "begin_range",
    "begin_azimuth", "begin_location", "end_range", "end_azimuth", "end_location",
    "episode_narrative", "event_narrative",
]

# Catalog columns carried into the enriched table (corners become WKT points).
CATALOG_KEPT = [
    f.name for f in CATALOG.fields
    if f.name not in ("llcrnrlat", "llcrnrlon", "urcrnrlat", "urcrnrlon")
]

POINT_COLUMNS = ["llcrnr", "urcrnr", "begin_loc", "end_loc"]

ENRICHED = T.StructType(
    [CATALOG[name] for name in CATALOG_KEPT]
    + [STORM_REPORTS[name] for name in REPORT_KEPT]
    + [T.StructField(name, T.StringType()) for name in POINT_COLUMNS]
)

PAYLOAD_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_utc", T.TimestampNTZType()),
    ]
)

RASTER_FRAMES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_index", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.ShortType())),
    ]
)

FLASH_POINTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("t_sec", T.DoubleType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("received_utc", T.TimestampType()),
    ]
)

MODEL_FORECASTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("lead", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.FloatType())),
    ]
)

CRITIC_LOGITS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("lead", T.IntegerType()),
        T.StructField("side", T.StringType()),
        T.StructField("logit", T.DoubleType()),
    ]
)

FEATURE_MAPS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("lead", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("loc", T.IntegerType()),
        T.StructField("feats", T.ArrayType(T.FloatType())),
    ]
)

LATENT_CODES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("mu", T.ArrayType(T.FloatType())),
        T.StructField("logvar", T.ArrayType(T.FloatType())),
        T.StructField("recon", T.ArrayType(T.FloatType())),
    ]
)

AFC_TRIALS = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("d0", T.DoubleType()),
        T.StructField("d1", T.DoubleType()),
        T.StructField("judge", T.DoubleType()),
    ]
)

AFC_FEATURES = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("loc", T.IntegerType()),
        T.StructField("ref", T.ArrayType(T.FloatType())),
        T.StructField("f0", T.ArrayType(T.FloatType())),
        T.StructField("f1", T.ArrayType(T.FloatType())),
    ]
)

JND_PAIRS = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("same", T.DoubleType()),
    ]
)

SENSOR_CHANNELS = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("storage_type", T.StringType()),
        T.StructField("native_size", T.IntegerType()),
        T.StructField("grid_size", T.IntegerType()),
        T.StructField("frame_count", T.IntegerType()),
        T.StructField("frame_step_s", T.IntegerType()),
    ]
)

TABLES = {
    "event_catalog": CATALOG,
    "storm_reports": STORM_REPORTS,
    "payload_files": PAYLOAD_FILES,
    "raster_frames": RASTER_FRAMES,
    "flash_points": FLASH_POINTS,
    "model_forecasts": MODEL_FORECASTS,
    "critic_logits": CRITIC_LOGITS,
    "feature_maps": FEATURE_MAPS,
    "latent_codes": LATENT_CODES,
    "afc_trials": AFC_TRIALS,
    "afc_features": AFC_FEATURES,
    "jnd_pairs": JND_PAIRS,
    "sensor_channels": SENSOR_CHANNELS,
}
