"""Press release event jobs: ingest detector output, reshape events, build graphs.

Annotation rows are de-duplicated by ``release_id`` (repeated deliveries are
copies).  That aggregation hash-partitions the rows by ``release_id``; every
reshaping after it works inside a row (see ``operators.annotations``), and
per-release aggregates need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import annotations as an
from corpusflow.operators import extract as ex
from corpusflow.session import run_dir
from corpusflow.sources.files import path_value, read_doc_lines
from corpusflow.sources.tables import SCHEMAS, read_table

ANNOTATION_COLUMNS = ["release_id", "file_name", "line", "entities", "events"]


def read_release_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line, text) of press releases from a folder of text files with one release per line.

    Lines are numbered from 0 in each file, however it is split for reading;
    empty lines count and stay, with an empty text.
    """
    name = F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B")))  # paths come as URIs
    return read_doc_lines(spark, folder).select(path_value(name).alias("file_name"), F.col("line").cast("long").alias("line"), "text")


def unique_annotations(spark: SparkSession, tables: str) -> DataFrame:
    """One annotation row per release_id."""
    return read_table(spark, tables, "release_annotations").dropDuplicates(["release_id"])


def checked_annotations(spark: SparkSession, tables: str) -> DataFrame:
    """Unique annotation rows with ``status`` ('valid' or 'quarantined') and ``reason``.

    A row is valid when its release exists and every mention and trigger span
    lies inside the release text and equals that substring.
    """
    releases = read_table(spark, tables, "releases").select("release_id", F.col("text").alias("_text"))
    joined = unique_annotations(spark, tables).join(releases, "release_id", "left")
    reason = (F.when(F.col("_text").isNull(), F.lit("unknown release"))
              .when(~an.spans_match(F.col("_text")), F.lit("span does not match text")))
    return (joined.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
            .drop("_text"))


def ingest_release_annotations(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write checked annotations (partitioned by status) and return the valid rows.

    Quarantined rows keep their reason under ``status=quarantined``.
    """
    out_dir = out_dir or run_dir(spark, "release_annotations")
    checked_annotations(spark, tables).write.partitionBy("status").parquet(f"{out_dir}/checked")
    stored = spark.read.parquet(f"{out_dir}/checked")
    return stored.where(F.col("status") == "valid").select(*ANNOTATION_COLUMNS)


def annotation_spans(spark: SparkSession, tables: str) -> DataFrame:
    """(release_id, spans): labelled spans of each line, mentions then triggers, by start."""
    return unique_annotations(spark, tables).select("release_id", an.span_rows().alias("spans"))


def flatten_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per entity mention with its entity and mention positions."""
    return an.explode_rows(unique_annotations(spark, tables), ["release_id"], an.mention_rows())


def flatten_events(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (event, argument, trigger) of the same event."""
    return an.explode_rows(unique_annotations(spark, tables), ["release_id"], an.event_rows())


def join_event_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Flattened event rows with every mention of the argument's entity."""
    return an.explode_rows(unique_annotations(spark, tables), ["release_id"], an.event_entity_rows())


def compact_events(spark: SparkSession, tables: str) -> DataFrame:
    """One row per event: type, sorted distinct triggers, role -> sorted mention texts."""
    return an.explode_rows(unique_annotations(spark, tables), ["release_id"], an.compact_event_rows())


def canonical_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """The canonical (longest, last on a tie) mention of each entity group."""
    return an.explode_rows(unique_annotations(spark, tables), ["release_id"], an.canonical_rows())


def event_graph_nodes(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Confident event and entity nodes of each release."""
    return an.explode_rows(unique_annotations(spark, tables), ["release_id"], an.node_rows(threshold=threshold))


def event_graph_edges(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Confident argument edges from event node to entity node."""
    return an.explode_rows(unique_annotations(spark, tables), ["release_id"], an.edge_rows(threshold=threshold))


def drop_isolated_nodes(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Graph nodes that touch at least one edge."""
    return an.connected_nodes(unique_annotations(spark, tables), ["release_id"], threshold)


def full_event_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Every event -> trigger, event -> entity group and group -> mention edge."""
    return an.explode_rows(unique_annotations(spark, tables), ["release_id"], an.full_graph_rows())


def event_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per event type (its first trigger's type): events and release lines having one.

    Counts are first taken per (release, type), which needs no shuffle on the
    release-partitioned rows, then summed per type with map-side partial sums.
    """
    first_types = F.filter(F.transform(an._events(), lambda e: F.get(an._triggers(e), 0)),
                           lambda t: t.isNotNull())
    per_release = (unique_annotations(spark, tables)
                   .select("release_id", F.explode(F.transform(first_types, lambda t: t.type)).alias("event_type"))
                   .groupBy("release_id", "event_type").agg(F.count(F.lit(1)).alias("n")))
    return per_release.groupBy("event_type").agg(F.sum("n").alias("n_events"),
                                                 F.count(F.lit(1)).alias("n_releases"))


def release_event_analysis(spark: SparkSession, tables: str, out_dir: str | None = None,
                           threshold: float = 0.5) -> DataFrame:
    """The whole events job, summarised per release line.

    Quarantines invalid annotation rows, writes the compact events, the pruned
    graph's nodes and its edges, and returns one row per release line with the
    sizes of each part (0 where the line has no valid annotations).
    """
    out_dir = out_dir or run_dir(spark, "release_events")
    valid = ingest_release_annotations(spark, tables, f"{out_dir}/annotations")
    keys = ["release_id"]
    an.explode_rows(valid, keys, an.compact_event_rows()).write.parquet(f"{out_dir}/compact_events")
    an.connected_nodes(valid, keys, threshold).write.parquet(f"{out_dir}/nodes")
    an.explode_rows(valid, keys, an.edge_rows(threshold=threshold)).write.parquet(f"{out_dir}/edges")
    sizes = valid.select(
        "release_id",
        F.size(an._entities()).alias("n_entities"),
        F.size(an._events()).alias("n_events"),
        F.size(an.mention_rows()).cast("long").alias("n_mentions"),
        F.size(an.compact_event_rows()).cast("long").alias("n_compact"),
        an.connected_node_count(threshold=threshold).cast("long").alias("n_nodes"),
        F.size(an.edge_rows(threshold=threshold)).cast("long").alias("n_edges"))
    releases = read_table(spark, tables, "releases").select("release_id", "file_name", "line")
    summary = releases.join(sizes, "release_id", "left")
    zero = {c: 0 for c in ["n_entities", "n_events", "n_mentions", "n_compact", "n_nodes", "n_edges"]}
    return summary.fillna(zero).select(
        "release_id", "file_name", "line", F.col("n_entities").cast("int"), F.col("n_events").cast("int"),
        "n_mentions", "n_compact", "n_nodes", "n_edges")


# -- rule-based detection ----------------------------------------------------------

def gazetteer_lexicon(spark: SparkSession, tables: str) -> DataFrame:
    """Stripped gazetteer surfaces, the smallest entry_id per surface."""
    return ex.prepare_lexicon(read_table(spark, tables, "gazetteer"), "surface", "entry_id",
                              ["entity_type", "group_key"])


def trigger_lexicon(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased trigger phrases; a phrase listed twice keeps its smallest trigger_id."""
    return ex.prepare_lexicon(read_table(spark, tables, "trigger_lexicon"), "trigger", "trigger_id",
                              ["event_type"], lower=True)


def extract_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Gazetteer names in each release line, longest match first, as typed mentions."""
    releases = read_table(spark, tables, "releases", spread=True)
    found = ex.match_lexicon(releases, "release_id", "text", gazetteer_lexicon(spark, tables),
                             ["entity_type", "group_key", "entry_id"])
    return found.select("release_id", "begin_offset", "end_offset", "text", "entity_type", "group_key", "entry_id")


def group_event_triggers(spark: SparkSession, tables: str) -> DataFrame:
    """Events of each press release line, those that several triggers tell of as one event with all of them."""
    return extract_events(spark, tables).withColumn("events", ex.merge_events(F.col("events")))


def extract_events(spark: SparkSession, tables: str) -> DataFrame:
    """Finance events, triggers, arguments and entity groups of each release line,
    in the detector's nested schema (release_id, file_name, line, entities, events)."""
    releases = read_table(spark, tables, "releases", spread=True)
    names = extract_entities(spark, tables).select("release_id", "begin_offset", "end_offset", "text",
                                                   "entity_type", "group_key")
    mentions = names.unionByName(ex.match_amounts(releases, "release_id", "text"))
    triggers = ex.match_lexicon(releases, "release_id", "text", trigger_lexicon(spark, tables),
                                ["event_type", "trigger_id"], any_case=True)
    nested = ex.assemble_events(releases, "release_id", "text", mentions, triggers)
    schema = SCHEMAS["release_annotations"]
    return (releases.select("release_id", "file_name", "line").join(nested, "release_id")
            .select("release_id", "file_name", "line", F.col("entities").cast(schema["entities"].dataType),
                    F.col("events").cast(schema["events"].dataType)))


# -- reference SQL (DuckDB) for tests --------------------------------------------
_ANN = "(SELECT DISTINCT ON (release_id) * FROM release_annotations)"

# Events per first-trigger type, and release lines having one.
EVENT_TYPE_COUNTS_SQL = f"""
WITH t AS (SELECT release_id, unnest(list_transform(list_filter(events, lambda e: len(e.triggers) > 0),
                                                    lambda e: e.triggers[1].type)) AS event_type FROM {_ANN})
SELECT event_type, COUNT(*)::BIGINT AS n_events, COUNT(DISTINCT release_id)::BIGINT AS n_releases
FROM t GROUP BY event_type
"""

# One row per mention with its positions.
FLATTEN_MENTIONS_SQL = f"""
WITH g AS (SELECT release_id, (i - 1)::INT AS entity_index, entities[i].mentions AS ms
           FROM {_ANN} a, range(1, len(a.entities) + 1) r(i)),
m AS (SELECT release_id, entity_index, (j - 1)::INT AS mention_index, ms[j] AS m
      FROM g, range(1, len(g.ms) + 1) r(j))
SELECT release_id, entity_index, mention_index, m.begin_offset, m.end_offset, m.score, m.text, m.type,
       m.group_score FROM m
"""

# One row per (event, argument, trigger).
FLATTEN_EVENTS_SQL = f"""
WITH e AS (SELECT release_id, (i - 1)::INT AS event_index, events[i] AS ev
           FROM {_ANN} a, range(1, len(a.events) + 1) r(i)),
ea AS (SELECT release_id, event_index, ev, (j - 1)::INT AS argument_index, ev.arguments[j] AS arg
       FROM e, range(1, len(e.ev.arguments) + 1) r(j)),
eat AS (SELECT release_id, event_index, argument_index, arg, (k - 1)::INT AS trigger_index, ev.triggers[k] AS t
        FROM ea, range(1, len(ea.ev.triggers) + 1) r(k))
SELECT release_id, event_index, argument_index, trigger_index, arg.entity_index, arg.role,
       arg.score AS argument_score, t.text AS trigger_text, t.type AS trigger_type, t.score AS trigger_score,
       t.group_score AS trigger_group_score
FROM eat
"""

_MENTIONS = f"""
g AS (SELECT release_id, (i - 1)::INT AS entity_index, entities[i].mentions AS ms
      FROM {_ANN} a, range(1, len(a.entities) + 1) r(i)),
m AS (SELECT release_id, entity_index, (j - 1)::INT AS mention_index, ms[j] AS m FROM g, range(1, len(g.ms) + 1) r(j))
"""

_EVENT_ARGS = f"""
ev AS (SELECT release_id, (i - 1)::INT AS event_index, events[i] AS e FROM {_ANN} a, range(1, len(a.events) + 1) r(i)),
args AS (SELECT release_id, event_index, (j - 1)::INT AS argument_index, e.arguments[j] AS a
         FROM ev, range(1, len(ev.e.arguments) + 1) r(j))
"""

# The canonical mention of each entity: longest text, the later one on a tie.
CANONICAL_MENTIONS_SQL = f"""
WITH {_MENTIONS},
r AS (SELECT *, row_number() OVER (PARTITION BY release_id, entity_index
                                   ORDER BY coalesce(length(m.text), -1) DESC, mention_index DESC) AS rn FROM m)
SELECT release_id, entity_index, m.text AS text, m.type AS type, m.score AS score, m.group_score AS group_score
FROM r WHERE rn = 1
"""

_NODES = f"""
{_MENTIONS},
canon AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY release_id, entity_index
                         ORDER BY coalesce(length(m.text), -1) DESC, mention_index DESC) AS rn FROM m) WHERE rn = 1),
{_EVENT_ARGS},
nodes AS (
  SELECT release_id, 'tr' || event_index AS node_id, 'trigger' AS kind, e.triggers[1].type AS label,
         10.0 * e.triggers[1].score AS size
  FROM ev WHERE len(e.triggers) > 0 AND e.triggers[1].group_score > 0.5
  UNION ALL
  SELECT release_id, 'en' || entity_index, 'entity', m.text, 10.0 * m.score FROM canon WHERE m.group_score > 0.5),
passing AS (SELECT *, row_number() OVER (PARTITION BY release_id, event_index, a.entity_index
                                         ORDER BY argument_index DESC) AS rn
            FROM args WHERE a.score > 0.5),
edges AS (
  SELECT p.release_id, 'tr' || p.event_index AS source, 'en' || p.a.entity_index AS target, p.a.role AS label,
         100.0 * p.a.score AS weight
  FROM passing p
  WHERE rn = 1
    AND EXISTS (SELECT 1 FROM nodes n WHERE n.release_id = p.release_id AND n.node_id = 'tr' || p.event_index)
    AND EXISTS (SELECT 1 FROM nodes n WHERE n.release_id = p.release_id AND n.node_id = 'en' || p.a.entity_index))
"""

# Confident event and entity nodes.
GRAPH_NODES_SQL = f"WITH {_NODES} SELECT release_id, node_id, kind, label, size FROM nodes"

# Confident argument edges between existing nodes.
GRAPH_EDGES_SQL = f"WITH {_NODES} SELECT release_id, source, target, label, weight FROM edges"

# Nodes that touch an edge.
CONNECTED_NODES_SQL = f"""WITH {_NODES}
SELECT n.release_id, n.node_id, n.kind, n.label, n.size FROM nodes n
WHERE EXISTS (SELECT 1 FROM edges e WHERE e.release_id = n.release_id AND n.node_id IN (e.source, e.target))
"""

# Event -> trigger, event -> entity group and group -> mention edges.
FULL_GRAPH_SQL = f"""
WITH {_MENTIONS}, {_EVENT_ARGS},
trig AS (SELECT release_id, event_index, (k - 1)::INT AS trigger_index FROM ev, range(1, len(ev.e.triggers) + 1) r(k))
SELECT release_id, 'ev' || event_index AS source, 'tr' || event_index || '_' || trigger_index AS target,
       'trigger' AS label, 1.0::DOUBLE AS weight FROM trig
UNION ALL
SELECT release_id, 'ev' || event_index, 'gr' || a.entity_index, a.role, a.score FROM args
UNION ALL
SELECT release_id, 'gr' || entity_index, 'mn' || entity_index || '_' || mention_index, 'mention', 1.0 FROM m
"""

# Each (event, argument, trigger) row with every mention of the argument's entity.
JOIN_EVENT_ENTITIES_SQL = f"""
WITH {_MENTIONS}, {_EVENT_ARGS},
eat AS (SELECT release_id, event_index, argument_index, a, (k - 1)::INT AS trigger_index, e.triggers[k] AS t
        FROM args JOIN ev USING (release_id, event_index), range(1, len(ev.e.triggers) + 1) r(k))
SELECT x.release_id, x.event_index, x.argument_index, x.trigger_index, x.a.entity_index, m.mention_index,
       x.a.role, x.a.score AS argument_score, x.t.text AS trigger_text, x.t.type AS trigger_type,
       m.m.text AS mention_text, m.m.type AS mention_type
FROM eat x JOIN m ON m.release_id = x.release_id AND m.entity_index = x.a.entity_index
"""

# Mentions then triggers as (start, end, label), stably sorted by start.
ANNOTATION_SPANS_SQL = f"""
SELECT release_id,
  list_transform(list_sort(list_transform(
      list_concat(flatten(list_transform(entities, lambda g: g.mentions)),
                  flatten(list_transform(events, lambda e: e.triggers))),
      lambda s, i: {{'start': s.begin_offset, 'seq': i, 'end': s.end_offset, 'label': s.type}})),
    lambda x: {{'start': x.start, 'end': x."end", 'label': x.label}}) AS spans
FROM {_ANN}
"""

# One readable row per event of the joined event-entity rows.
COMPACT_EVENTS_SQL = f"""
WITH {_MENTIONS}, {_EVENT_ARGS},
eat AS (SELECT release_id, event_index, argument_index, a, (k - 1)::INT AS trigger_index, e.triggers[k] AS t
        FROM args JOIN ev USING (release_id, event_index), range(1, len(ev.e.triggers) + 1) r(k)),
j AS (SELECT x.release_id, x.event_index, x.trigger_index, x.a.role AS role, x.t.text AS trigger_text,
             x.t.type AS trigger_type, m.m.text AS mention_text
      FROM eat x JOIN m ON m.release_id = x.release_id AND m.entity_index = x.a.entity_index),
tc AS (SELECT release_id, event_index, trigger_type, COUNT(*) AS c, MIN(trigger_index) AS mt FROM j
       GROUP BY release_id, event_index, trigger_type),
et AS (SELECT release_id, event_index, trigger_type AS event_type FROM (
         SELECT *, row_number() OVER (PARTITION BY release_id, event_index ORDER BY c DESC, mt) AS rn FROM tc)
       WHERE rn = 1),
tr AS (SELECT release_id, event_index, list_sort(list_distinct(list(trigger_text))) AS triggers FROM j
       GROUP BY release_id, event_index),
ro AS (SELECT release_id, event_index, role, list_sort(list_distinct(list(mention_text))) AS texts FROM j
       WHERE role IS NOT NULL GROUP BY release_id, event_index, role),
rm AS (SELECT release_id, event_index, map(list(role ORDER BY role), list(texts ORDER BY role)) AS roles FROM ro
       GROUP BY release_id, event_index)
SELECT release_id, event_index, event_type, triggers, coalesce(roles, MAP {{}}) AS roles
FROM et JOIN tr USING (release_id, event_index) LEFT JOIN rm USING (release_id, event_index)
"""

# Unique annotation rows whose release exists and whose spans all match its text.
INGEST_ANNOTATIONS_SQL = f"""
WITH j AS (SELECT a.*, r.text AS rtext FROM {_ANN} a JOIN releases r USING (release_id)),
s AS (SELECT *, list_concat(flatten(list_transform(entities, lambda g: g.mentions)),
                            flatten(list_transform(events, lambda e: e.triggers))) AS spans FROM j)
SELECT release_id, file_name, line, entities, events FROM s
WHERE coalesce(list_bool_and(list_transform(spans, lambda m: coalesce(
        m.begin_offset >= 0 AND m.begin_offset < m.end_offset AND m.end_offset <= length(rtext)
        AND substr(rtext, m.begin_offset + 1, m.end_offset - m.begin_offset) = m.text, false))), true)
"""

# Per release line: array sizes and row counts of the reshaped tables (valid annotations only).
RELEASE_ANALYSIS_SQL = f"""
WITH valid AS ({INGEST_ANNOTATIONS_SQL}),
{_NODES.replace(_ANN, "valid")},
connected AS (SELECT n.release_id, COUNT(*) AS c FROM nodes n
              WHERE EXISTS (SELECT 1 FROM edges e WHERE e.release_id = n.release_id AND n.node_id IN (e.source, e.target))
              GROUP BY n.release_id),
ecount AS (SELECT release_id, COUNT(*) AS c FROM edges GROUP BY release_id),
mcount AS (SELECT release_id, COUNT(*) AS c FROM m GROUP BY release_id),
eat AS (SELECT release_id, event_index, a, (k - 1)::INT AS trigger_index
        FROM args JOIN ev USING (release_id, event_index), range(1, len(ev.e.triggers) + 1) r(k)),
joined AS (SELECT DISTINCT x.release_id, x.event_index FROM eat x
           JOIN m ON m.release_id = x.release_id AND m.entity_index = x.a.entity_index),
ccount AS (SELECT release_id, COUNT(*) AS c FROM joined GROUP BY release_id)
SELECT r.release_id, r.file_name, r.line,
       coalesce(len(v.entities), 0)::INT AS n_entities, coalesce(len(v.events), 0)::INT AS n_events,
       coalesce(mcount.c, 0)::BIGINT AS n_mentions, coalesce(ccount.c, 0)::BIGINT AS n_compact,
       coalesce(connected.c, 0)::BIGINT AS n_nodes, coalesce(ecount.c, 0)::BIGINT AS n_edges
FROM releases r LEFT JOIN valid v USING (release_id) LEFT JOIN mcount USING (release_id)
     LEFT JOIN ccount USING (release_id) LEFT JOIN connected USING (release_id) LEFT JOIN ecount USING (release_id)
"""
