"""Stored models and stored features: replaced as a whole, loaded by id and version, equal to what was saved."""

import os

import pytest
from fleetlife.operators import features as FT
from fleetlife.plans import training


def test_features_are_stored_with_code_book_and_scaler(spark, tmp_path):
    features = spark.createDataFrame([("a", 1, 1, 0.5, 0.0, 0.1, 0.2, 0.3, 0.4)], "device string, episode long, cycle long, label double, code_scaled double, temperature double, humidity double, battery double, battery_temperature double")
    book = spark.createDataFrame([("a", 0.0, 0.0)], "device string, code double, code_scaled double")
    scaler = FT.Scaler({"code": (0.0, 0.0), "humidity": (None, None)})
    training.store_features(training.TrainingData(features, features, book, scaler), f"{tmp_path}/stored")
    loaded, codes, bounds = training.load_features(spark, f"{tmp_path}/stored")
    assert loaded.collect() == features.collect() and codes.collect() == book.collect() and bounds == scaler
