"""Attach the output of key phrase and entity detectors to the films it is about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from corpusflow.session import materialize, run_dir
from corpusflow.sources.files import read_detector_records
from corpusflow.sources.tables import SCHEMAS

LINE = [T.StructField("file", T.StringType()), T.StructField("line", T.LongType())]
PHRASE_RECORD = T.StructType(LINE + [SCHEMAS["plot_phrases"]["key_phrases"]])
ENTITY_RECORD = T.StructType(LINE + [SCHEMAS["plot_entities"]["entities"]])


def attach_detector_output(spark: SparkSession, phrase_files: str, entity_files: str, line_map: DataFrame,
                           out_dir: str | None = None) -> DataFrame:
    """(movie_id, line, key_phrases, entities) of every film with a record of both kinds; also written.

    Detectors read plots as lines of a text file and know them by line number
    alone; ``line_map`` (line, movie_id) leads back to the films.  A record may have
    been delivered several times, and files and lines may come in any order.
    """
    phrases = read_detector_records(spark, phrase_files, PHRASE_RECORD).drop("file").dropDuplicates(["line"])
    entities = read_detector_records(spark, entity_files, ENTITY_RECORD).drop("file").dropDuplicates(["line"])
    films = line_map.select("line", "movie_id").join(phrases, "line").join(entities, "line")
    return materialize(films.select("movie_id", "line", "key_phrases", "entities"), f"{out_dir or run_dir(spark, 'attached')}/films")
