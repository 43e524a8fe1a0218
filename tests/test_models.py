"""What the models are for: a dead gauge stands out, and the forecast beats repeating the last hour."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from pluvio.plans import reports
from pluvio.sources.tables import READINGS, STATIONS


def test_the_forecast_beats_the_last_hour(spark, data_dir):
    scored = reports.next_hour_rain_model(spark, os.path.join(data_dir, "sf0.01"))
    model, last_hour = scored.agg(F.avg("abs_error"), F.avg("baseline_abs_error")).first()
    print(model, last_hour)
    assert model < last_hour
