"""Film search documents and dashboard facets.

A search document joins a film's name, its raw plot, its key phrase texts and
its entity texts by type.  Plots and both annotation tables are de-duplicated
by ``movie_id`` first, which hash-partitions them on the join key, so the
joins between them need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.ranking import top_k_per_group
from corpusflow.session import materialize, run_dir
from corpusflow.sources.tables import read_table

ENTITY_FACETS = (("persons", "PERSON"), ("locations", "LOCATION"), ("events", "EVENT"),
                 ("organizations", "ORGANIZATION"))
FACETS = ("keyphrases",) + tuple(name for name, _ in ENTITY_FACETS)
DOC_COLUMNS = ["movie_id", "name", "plot", *FACETS]


def _json_values(col: str) -> Column:
    """Values of a JSON object string, sorted by code point (duplicates kept)."""
    return F.array_sort(F.map_values(F.from_json(F.col(col), "map<string,string>")))


def typed_films(films: DataFrame) -> DataFrame:
    """Films with the release year and the language, country and genre names parsed."""
    year = F.when(F.col("release_date").isNotNull(),
                  F.expr("try_cast(substring(release_date, 1, 4) as int)"))
    return films.select("movie_id", "freebase_id", "name", "release_date", year.alias("release_year"),
                        "box_office_revenue", "runtime", _json_values("languages").alias("languages"),
                        _json_values("countries").alias("countries"), _json_values("genres").alias("genres"))


def ingest_films(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the typed film table."""
    out_dir = out_dir or run_dir(spark, "films")
    return materialize(typed_films(read_table(spark, tables, "films")), f"{out_dir}/films")


def entity_lists(entities: str = "entities") -> list[Column]:
    """The texts of the entities of each facet type, in array order, repeats kept."""
    return [F.transform(F.filter(F.coalesce(F.col(entities), F.array()), lambda e: e.type == t), lambda e: e.text)
            .alias(name) for name, t in ENTITY_FACETS]


def plot_entities_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """(movie_id, persons, locations, events, organizations) from detected entities."""
    ents = read_table(spark, tables, "plot_entities").dropDuplicates(["movie_id"])
    return ents.select("movie_id", *entity_lists())


def search_docs(spark: SparkSession, tables: str) -> DataFrame:
    """One search document per film that has a plot, a film row and both annotations."""
    plots = read_table(spark, tables, "plots").where(F.col("plot").isNotNull()).dropDuplicates(["movie_id"])
    phrases = (read_table(spark, tables, "plot_phrases").dropDuplicates(["movie_id"])
               .select("movie_id", F.transform("key_phrases", lambda p: p.text).alias("keyphrases")))
    ents = plot_entities_by_type(spark, tables)
    films = read_table(spark, tables, "films").select("movie_id", "name")
    return (plots.join(phrases, "movie_id").join(ents, "movie_id").join(films, "movie_id")
            .select(*DOC_COLUMNS))


def build_search_docs(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The whole indexing job: write the search table and one JSON document per film."""
    out_dir = out_dir or run_dir(spark, "search_docs")
    docs = materialize(search_docs(spark, tables), f"{out_dir}/index")
    docs.select(F.to_json(F.struct(*DOC_COLUMNS)).alias("value")).write.text(f"{out_dir}/json")
    return docs


def upsert_docs(index: DataFrame, batch: DataFrame, key: str = "movie_id") -> DataFrame:
    """Every batch document replaces the stored one with its key; other stored ones stay.

    The batch is de-duplicated by key first, so upserting it twice gives the
    same index.
    """
    batch = batch.dropDuplicates([key])
    return index.join(batch.select(key), key, "left_anti").unionByName(batch.select(*index.columns))


def upsert_index(spark: SparkSession, index_path: str, batch: DataFrame, out_path: str) -> DataFrame:
    """Merge ``batch`` into the index stored at ``index_path`` and write the result
    to the new location ``out_path``; the old index stays readable meanwhile."""
    index = spark.read.parquet(index_path)
    return materialize(upsert_docs(index, batch), out_path)


def _facet_values(docs: DataFrame) -> DataFrame:
    """(movie_id, facet, text): each distinct value of each facet of each document."""
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.array_distinct(F.col(f)).alias("values"))
                                  for f in FACETS]))
    per_facet = docs.select("movie_id", stacked.alias("s"))
    return (per_facet.select("movie_id", "s.facet", F.explode("s.values").alias("text"))
            .where(F.col("text").isNotNull()))


def facet_counts(docs: DataFrame) -> DataFrame:
    """(facet, text, n_docs): documents whose facet contains the exact text."""
    return _facet_values(docs).groupBy("facet", "text").agg(F.count(F.lit(1)).alias("n_docs"))


def rank_facets(counts: DataFrame, k: int = 25) -> DataFrame:
    """(facet, rank, text, n_docs): the k values in most documents per facet, ties by text."""
    ranked = top_k_per_group(counts, ["facet"], [F.desc("n_docs"), F.asc("text")], k)
    return ranked.select("facet", F.col("rank").cast("int"), "text", "n_docs")


def facet_top_terms(spark: SparkSession, tables: str, k: int = 25) -> DataFrame:
    """The k values found in most films for key phrases and each entity type."""
    return rank_facets(facet_counts(search_docs(spark, tables)), k)


def facet_drill_down(spark: SparkSession, tables: str, selections: list[tuple[str, str]] | None = None) -> DataFrame:
    """(movie_id, name, n_matching) of documents holding every selected facet value.

    The default selection is the top persons value and the top locations value.
    """
    matched, n = selected_docs(spark, tables, selections, ("persons", "locations"))
    return matched.select("movie_id", "name", F.lit(n).cast("long").alias("n_matching"))


def selected_docs(spark: SparkSession, tables: str, selections: list[tuple[str, str]] | None,
                  default: tuple[str, ...]) -> tuple[DataFrame, int]:
    """The search documents that hold every selected (facet, text), and their number.

    Without ``selections`` the top value of each facet in ``default`` is selected.
    """
    docs = materialize(search_docs(spark, tables), f"{run_dir(spark, 'selected_docs')}/docs")
    if selections is None:
        top = rank_facets(facet_counts(docs), 1).where(F.col("facet").isin(*default))
        selections = [(r["facet"], r["text"]) for r in top.collect()]
    for facet, value in selections:
        docs = docs.where(F.array_contains(F.col(facet), value))
    return docs, docs.count()


def facet_counts_selected(spark: SparkSession, tables: str, selections: list[tuple[str, str]] | None = None,
                          k: int = 25) -> DataFrame:
    """(facet, rank, text, n_docs, n_matching): the commonest facet values among the selected documents.

    The default selection is the top locations value; an empty one selects all.
    """
    matched, n = selected_docs(spark, tables, selections, ("locations",))
    return rank_facets(facet_counts(matched), k).withColumn("n_matching", F.lit(n).cast("long"))


def facet_doc_count(spark: SparkSession, tables: str) -> DataFrame:
    """(facet, n_docs): documents with a non-empty array per facet, and 'all'."""
    docs = search_docs(spark, tables)
    aggs = [F.count(F.lit(1)).alias("all")] + [F.count_if(F.size(f) > 0).alias(f) for f in FACETS]
    counts = docs.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("long").alias("n_docs"))
                                  for f in ("all",) + FACETS]))
    return counts.select(stacked.alias("s")).select("s.facet", "s.n_docs")


# -- reference SQL (DuckDB) for tests --------------------------------------------

# Entity texts by type per film.
ENTITIES_BY_TYPE_SQL = """
SELECT movie_id,
  list_transform(list_filter(entities, lambda e: e.type = 'PERSON'), lambda e: e.text) AS persons,
  list_transform(list_filter(entities, lambda e: e.type = 'LOCATION'), lambda e: e.text) AS locations,
  list_transform(list_filter(entities, lambda e: e.type = 'EVENT'), lambda e: e.text) AS events,
  list_transform(list_filter(entities, lambda e: e.type = 'ORGANIZATION'), lambda e: e.text) AS organizations
FROM (SELECT DISTINCT ON (movie_id) * FROM plot_entities)
"""

_DOCS = """
docs AS (
  SELECT p.movie_id, list_transform(k.key_phrases, lambda x: x.text) AS keyphrases,
    list_transform(list_filter(e.entities, lambda x: x.type = 'PERSON'), lambda x: x.text) AS persons,
    list_transform(list_filter(e.entities, lambda x: x.type = 'LOCATION'), lambda x: x.text) AS locations,
    list_transform(list_filter(e.entities, lambda x: x.type = 'EVENT'), lambda x: x.text) AS events,
    list_transform(list_filter(e.entities, lambda x: x.type = 'ORGANIZATION'), lambda x: x.text) AS organizations
  FROM (SELECT DISTINCT ON (movie_id) * FROM plots WHERE plot IS NOT NULL) p
  JOIN (SELECT DISTINCT ON (movie_id) * FROM plot_phrases) k USING (movie_id)
  JOIN (SELECT DISTINCT ON (movie_id) * FROM plot_entities) e USING (movie_id)
  JOIN films f USING (movie_id))
"""

# Documents per facet with a non-empty array, and in total.
FACET_DOC_COUNT_SQL = f"""
WITH {_DOCS}
SELECT 'all' AS facet, COUNT(*)::BIGINT AS n_docs FROM docs
UNION ALL SELECT 'keyphrases', COUNT_IF(len(keyphrases) > 0)::BIGINT FROM docs
UNION ALL SELECT 'persons', COUNT_IF(len(persons) > 0)::BIGINT FROM docs
UNION ALL SELECT 'locations', COUNT_IF(len(locations) > 0)::BIGINT FROM docs
UNION ALL SELECT 'events', COUNT_IF(len(events) > 0)::BIGINT FROM docs
UNION ALL SELECT 'organizations', COUNT_IF(len(organizations) > 0)::BIGINT FROM docs
"""

# Top 25 values per facet by documents.
FACET_TOP_TERMS_SQL = f"""
WITH {_DOCS},
v AS (SELECT movie_id, 'keyphrases' AS facet, unnest(list_distinct(keyphrases)) AS text FROM docs
      UNION ALL SELECT movie_id, 'persons', unnest(list_distinct(persons)) FROM docs
      UNION ALL SELECT movie_id, 'locations', unnest(list_distinct(locations)) FROM docs
      UNION ALL SELECT movie_id, 'events', unnest(list_distinct(events)) FROM docs
      UNION ALL SELECT movie_id, 'organizations', unnest(list_distinct(organizations)) FROM docs),
c AS (SELECT facet, text, COUNT(*)::BIGINT AS n_docs FROM v WHERE text IS NOT NULL GROUP BY facet, text),
r AS (SELECT facet, (row_number() OVER (PARTITION BY facet ORDER BY n_docs DESC, text))::INT AS rank, text, n_docs
      FROM c)
SELECT facet, rank, text, n_docs FROM r WHERE rank <= 25
"""

# Documents holding the top persons value and the top locations value.
FACET_DRILL_DOWN_SQL = f"""
WITH {_DOCS},
v AS (SELECT movie_id, 'persons' AS facet, unnest(list_distinct(persons)) AS text FROM docs
      UNION ALL SELECT movie_id, 'locations', unnest(list_distinct(locations)) FROM docs),
c AS (SELECT facet, text, COUNT(*) AS n FROM v WHERE text IS NOT NULL GROUP BY facet, text),
top AS (SELECT facet, text FROM (SELECT *, row_number() OVER (PARTITION BY facet ORDER BY n DESC, text) AS r FROM c)
        WHERE r = 1),
m AS (SELECT d.movie_id, f.name FROM docs d JOIN films f USING (movie_id)
      WHERE coalesce(list_contains(d.persons, (SELECT text FROM top WHERE facet = 'persons')), true)
        AND coalesce(list_contains(d.locations, (SELECT text FROM top WHERE facet = 'locations')), true))
SELECT movie_id, name, (SELECT COUNT(*) FROM m)::BIGINT AS n_matching FROM m
"""

# Typed films: release year and sorted language, country and genre names.
INGEST_FILMS_SQL = """
SELECT movie_id, freebase_id, name, release_date,
       CASE WHEN release_date IS NOT NULL THEN try_cast(substr(release_date, 1, 4) AS INTEGER) END AS release_year,
       box_office_revenue, runtime,
       list_sort(map_values(json_transform(languages, '"MAP(VARCHAR, VARCHAR)"'))) AS languages,
       list_sort(map_values(json_transform(countries, '"MAP(VARCHAR, VARCHAR)"'))) AS countries,
       list_sort(map_values(json_transform(genres, '"MAP(VARCHAR, VARCHAR)"'))) AS genres
FROM films
"""
