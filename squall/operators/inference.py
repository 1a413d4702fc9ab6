"""Batch application of user-supplied forecast models.

A model is given as a factory: a picklable callable returning the model, itself a
callable on NumPy arrays. ``predict_batch_udf`` calls the factory once per Python
worker and feeds Arrow batches of fixed size, so the model is loaded once per
worker and results do not depend on batching or partitioning. The model call is
the only Python step; normalisation, window gathering and scoring stay in Spark.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions.columns import zscore_pixels
from squall.schemas import N_IN, N_OUT, ZSCORE

ModelFactory = Callable[[], Callable]


def nowcast_udf(model_factory: ModelFactory, side: int, n_in: int = N_IN, n_out: int = N_OUT,
                batch_size: int = 32):
    """UDF: flat ``n_in`` normalised frames in, flat ``n_out`` frames out.

    The model receives ``[batch, n_in, side, side]`` and returns ``[batch, n_out, side, side]``
    or a list whose first element is that array.
    """
    def make_predict():
        model = model_factory()

        def predict(x: np.ndarray) -> np.ndarray:
            y = model(x.reshape(len(x), n_in, side, side))
            if isinstance(y, (list, tuple)):
                y = y[0]
            return np.asarray(y, dtype=np.float32).reshape(len(x), n_out * side * side)
        return predict

    return predict_batch_udf(make_predict, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                             input_tensor_shapes=[[n_in * side * side]])


def gather_inputs(windows: DataFrame, n_in: int = N_IN, key=("id", "start")) -> DataFrame:
    """The input frames of each window, in step order, as one flat array (a bounded group)."""
    ins = windows.where(F.col("role") == "IN")
    g = ins.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("step", "pixels"))).alias("_s"))
    return g.where(F.size("_s") == n_in).select(
        *key, F.flatten(F.transform("_s", lambda s: s["pixels"])).alias("x"))


def predict_sequences(windows: DataFrame, model_factory: ModelFactory, side: int, n_in: int = N_IN,
                      n_out: int = N_OUT, batch_size: int = 32, channel: str = "vil",
                      key=("id", "start")) -> DataFrame:
    """Forecast ``n_out`` frames per window: z-score the inputs, apply the model, undo the z-score.

    Returns ``(key..., lead, pixels ARRAY<FLOAT>)`` with leads ``1 .. n_out``.
    """
    shift, scale = ZSCORE[channel]
    x = gather_inputs(windows, n_in, key)
    x = x.select(*key, zscore_pixels("x", shift=shift, scale=scale).cast("array<float>").alias("x"))
    udf = nowcast_udf(model_factory, side, n_in, n_out, batch_size)
    y = x.select(*key, udf("x").alias("y"))
    hw = side * side
    frames = F.transform(F.sequence(F.lit(0), F.lit(n_out - 1)), lambda i: F.slice("y", i * hw + 1, hw))
    out = y.select(*key, F.posexplode(frames).alias("i", "z"))
    return out.select(*key, (F.col("i") + 1).cast("int").alias("lead"),
                      zscore_pixels("z", shift=shift, scale=scale, reverse=True).cast("array<float>").alias("pixels"))


def synthesis_udf(model_factory: ModelFactory, ir_side: int, lght_side: int, out_side: int,
                  batch_size: int = 32):
    """UDF: raw ``ir069``, ``ir107`` and ``lght`` frames in, one radar frame out."""
    def make_predict():
        model = model_factory()

        def predict(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
            n = len(a)
            y = model(a.reshape(n, ir_side, ir_side), b.reshape(n, ir_side, ir_side),
                      c.reshape(n, lght_side, lght_side))
            if isinstance(y, (list, tuple)):
                y = y[0]
            return np.asarray(y, dtype=np.float32).reshape(n, out_side * out_side)
        return predict

    return predict_batch_udf(make_predict, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                             input_tensor_shapes=[[ir_side * ir_side], [ir_side * ir_side],
                                                  [lght_side * lght_side]])


def predict_frames(samples: DataFrame, model_factory: ModelFactory, ir_side: int, lght_side: int,
                   out_side: int, batch_size: int = 32, key=("id", "t")) -> DataFrame:
    """Apply a synthesis model to every sample: ``(key..., pixels ARRAY<FLOAT>)``."""
    udf = synthesis_udf(model_factory, ir_side, lght_side, out_side, batch_size)
    return samples.select(*key, udf("ir069", "ir107", "lght").alias("pixels"))
