"""Reshaping nested event annotations into flat tables and graphs.

An annotation row holds one release line's entity groups and events.  Every
reshaping here relates parts of the *same* row (an argument's entity index
points into that row's own ``entities``), so each one is written as
higher-order array functions that build an array of result structs per row,
followed by one ``inline`` generator.  No step joins or groups across rows,
so none of them shuffles, and a row's work is bounded by its own size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.sources.tables import ARGUMENT, ENTITY_GROUP, EVENT, MENTION


def _arr(col: Column, element_type) -> Column:
    """``col``, or an empty array of ``element_type`` when it is null."""
    return F.coalesce(col, F.array().cast(f"array<{element_type.simpleString()}>"))


def _entities(col="entities") -> Column:
    return _arr(F.col(col) if isinstance(col, str) else col, ENTITY_GROUP)


def _events(col="events") -> Column:
    return _arr(F.col(col) if isinstance(col, str) else col, EVENT)


def _mentions(group: Column) -> Column:
    return _arr(group.mentions, MENTION)


def _triggers(event: Column) -> Column:
    return _arr(event.triggers, MENTION)


def _arguments(event: Column) -> Column:
    return _arr(event.arguments, ARGUMENT)


def explode_rows(df: DataFrame, keys: list[str], rows: Column) -> DataFrame:
    """One output row per struct of ``rows``, with ``keys`` copied.

    ``inline_outer`` plus a filter on the struct's first field (a position,
    never null) is used instead of ``inline``, for which Spark would infer a
    ``size(rows) > 0`` filter that evaluates the whole array expression twice.
    """
    out = df.select(*keys, F.inline_outer(rows))
    first = [c for c in out.columns if c not in keys][0]
    return out.where(F.col(first).isNotNull())


# -- spans and flat tables -------------------------------------------------------

def span_rows(entities="entities", events="events") -> Column:
    """Mentions (entity by entity) then triggers (event by event) as
    (start, end, label), sorted by start with list order kept among equal starts."""
    mentions = F.flatten(F.transform(_entities(entities), _mentions))
    triggers = F.flatten(F.transform(_events(events), _triggers))
    tagged = F.transform(F.concat(mentions, triggers), lambda m, i: F.struct(
        m.begin_offset.alias("start"), i.alias("seq"), m.end_offset.alias("end"), m.type.alias("label")))
    return F.transform(F.array_sort(tagged), lambda s: F.struct(s.start.alias("start"), s.end.alias("end"),
                                                                s.label.alias("label")))


def mention_rows(entities="entities") -> Column:
    """One struct per mention with its entity and mention positions."""
    return F.flatten(F.transform(_entities(entities), lambda g, ei: F.transform(_mentions(g), lambda m, mi: F.struct(
        ei.alias("entity_index"), mi.alias("mention_index"), m.begin_offset.alias("begin_offset"),
        m.end_offset.alias("end_offset"), m.score.alias("score"), m.text.alias("text"), m.type.alias("type"),
        m.group_score.alias("group_score")))))


def event_rows(events="events") -> Column:
    """One struct per (event, argument, trigger) of the same event."""
    return F.flatten(F.transform(_events(events), lambda e, ei: F.flatten(F.transform(
        _arguments(e), lambda a, ai: F.transform(_triggers(e), lambda t, ti: F.struct(
            ei.alias("event_index"), ai.alias("argument_index"), ti.alias("trigger_index"),
            a.entity_index.alias("entity_index"), a.role.alias("role"), a.score.alias("argument_score"),
            t.text.alias("trigger_text"), t.type.alias("trigger_type"), t.score.alias("trigger_score"),
            t.group_score.alias("trigger_group_score")))))))


def _entity_mentions(entities: Column, index: Column) -> Column:
    """Mentions of entity ``index`` of the row, empty when there is no such entity."""
    return _arr(F.get(entities, index).mentions, MENTION)


def event_entity_rows(events="events", entities="entities") -> Column:
    """Each (event, argument, trigger) with every mention of the argument's entity."""
    ents = _entities(entities)
    return F.flatten(F.transform(_events(events), lambda e, ei: F.flatten(F.transform(
        _arguments(e), lambda a, ai: F.flatten(F.transform(_triggers(e), lambda t, ti: F.transform(
            _entity_mentions(ents, a.entity_index), lambda m, mi: F.struct(
                ei.alias("event_index"), ai.alias("argument_index"), ti.alias("trigger_index"),
                a.entity_index.alias("entity_index"), mi.alias("mention_index"), a.role.alias("role"),
                a.score.alias("argument_score"), t.text.alias("trigger_text"), t.type.alias("trigger_type"),
                m.text.alias("mention_text"), m.type.alias("mention_type")))))))))


def _sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def compact_event_rows(events="events", entities="entities") -> Column:
    """One readable struct per event that has joined event-entity rows.

    Every trigger of an event pairs with the same argument mentions, so the
    type found in most joined rows is the commonest trigger type; a tie goes
    to the type of the lowest trigger position.
    """
    ents = _entities(entities)

    def one(e, ei):
        args = F.filter(_arguments(e), lambda a: F.size(_entity_mentions(ents, a.entity_index)) > 0)
        trigs = _triggers(e)
        types = F.array_distinct(F.transform(trigs, lambda t: t.type))
        ranked = F.transform(types, lambda ty: F.struct(
            (-F.size(F.filter(trigs, lambda t: t.type.eqNullSafe(ty)))).alias("neg_count"),
            F.array_position(F.transform(trigs, lambda t: F.coalesce(t.type, F.lit("\u0000null"))),
                             F.coalesce(ty, F.lit("\u0000null"))).alias("first_pos"),
            ty.alias("type")))
        roles = _sorted_distinct(F.transform(args, lambda a: a.role))
        role_mentions = F.transform(roles, lambda ro: _sorted_distinct(F.flatten(F.transform(
            F.filter(args, lambda a: a.role == ro),
            lambda a: F.transform(_entity_mentions(ents, a.entity_index), lambda m: m.text)))))
        return F.struct(
            ei.alias("event_index"),
            F.get(F.array_sort(ranked), 0).type.alias("event_type"),
            _sorted_distinct(F.transform(trigs, lambda t: t.text)).alias("triggers"),
            F.map_from_arrays(roles, role_mentions).alias("roles"),
            ((F.size(args) > 0) & (F.size(trigs) > 0)).alias("_present"))

    rows = F.transform(_events(events), one)
    return F.transform(F.filter(rows, lambda r: r._present), lambda r: F.struct(
        r.event_index.alias("event_index"), r.event_type.alias("event_type"), r.triggers.alias("triggers"),
        r.roles.alias("roles")))


def _canonical(mentions: Column) -> Column:
    """The mention with the longest text, the later one on a tie; null when none."""
    best = F.array_max(F.transform(mentions, lambda m, j: F.struct(
        F.coalesce(F.length(m.text), F.lit(-1)).alias("len"), j.alias("pos"), m.alias("m"))))
    return best.m


def canonical_rows(entities="entities") -> Column:
    """One struct per entity with at least one mention: its canonical mention."""
    rows = F.transform(_entities(entities), lambda g, ei: F.struct(ei.alias("entity_index"),
                                                                   _canonical(_mentions(g)).alias("m")))
    return F.transform(F.filter(rows, lambda r: r.m.isNotNull()), lambda r: F.struct(
        r.entity_index.alias("entity_index"), r.m.text.alias("text"), r.m.type.alias("type"),
        r.m.score.alias("score"), r.m.group_score.alias("group_score")))


def event_party_rows(events="events", entities="entities", threshold: float = 0.5) -> Column:
    """One struct per event with a trigger: its type and the canonical mentions of its arguments scored above ``threshold``.

    Each mention is there once; arguments that point to a missing entity are left out.
    """
    names = F.transform(_entities(entities), lambda g: _canonical(_mentions(g)).text)
    rows = F.transform(_events(events), lambda e, i: F.struct(
        i.alias("event_index"), F.size(_triggers(e)).alias("triggers"), F.get(_triggers(e), 0).type.alias("event_type"),
        F.array_compact(F.array_distinct(F.transform(F.filter(_arguments(e), lambda a: a.score > threshold),
                                                     lambda a: F.get(names, a.entity_index)))).alias("names")))
    return F.transform(F.filter(rows, lambda r: r.triggers > 0), lambda r: F.struct(r.event_index.alias("event_index"),
                       r.event_type.alias("event_type"), r.names.alias("names")))


# -- graphs -----------------------------------------------------------------------

def _node(node_id: Column, kind: str, label: Column, score: Column) -> Column:
    return F.struct(node_id.alias("node_id"), F.lit(kind).alias("kind"), label.alias("label"),
                    (F.lit(10.0) * score).alias("size"))


def node_rows(events="events", entities="entities", threshold: float = 0.5) -> Column:
    """Event nodes 'tr<i>' (first trigger) and entity nodes 'en<i>' (canonical
    mention) whose group score is above ``threshold``."""
    trig = F.transform(_events(events), lambda e, i: F.struct(
        _node(F.concat(F.lit("tr"), i.cast("string")), "trigger", F.get(_triggers(e), 0).type,
              F.get(_triggers(e), 0).score).alias("n"),
        F.get(_triggers(e), 0).group_score.alias("gs")))
    ent = F.transform(_entities(entities), lambda g, i: F.struct(
        _node(F.concat(F.lit("en"), i.cast("string")), "entity", _canonical(_mentions(g)).text,
              _canonical(_mentions(g)).score).alias("n"),
        _canonical(_mentions(g)).group_score.alias("gs")))
    return F.transform(F.filter(F.concat(trig, ent), lambda x: x.gs > threshold), lambda x: x.n)


def edge_rows(events="events", entities="entities", threshold: float = 0.5) -> Column:
    """Arguments above ``threshold`` as edges 'tr<i>' -> 'en<entity>' labelled by
    role, weight 100 * score; a repeated entity keeps the later argument, and
    edges to nodes that are not in :func:`node_rows` are dropped."""
    node_ids = F.transform(node_rows(events, entities, threshold), lambda n: n.node_id)

    def event_edges(e, i):
        args = _arguments(e)
        kept = F.filter(args, lambda a, ai: (a.score > threshold) & ~F.exists(
            F.filter(args, lambda b, bi: bi > ai),
            lambda b: (b.score > threshold) & (b.entity_index == a.entity_index)))
        return F.transform(kept, lambda a: F.struct(
            F.concat(F.lit("tr"), i.cast("string")).alias("source"),
            F.concat(F.lit("en"), a.entity_index.cast("string")).alias("target"),
            a.role.alias("label"), (F.lit(100.0) * a.score).alias("weight")))

    edges = F.flatten(F.transform(_events(events), event_edges))
    return F.filter(edges, lambda x: F.array_contains(node_ids, x.source) & F.array_contains(node_ids, x.target))


def edge_ends(events="events", entities="entities", threshold: float = 0.5) -> Column:
    """Node ids that are an end of some edge of :func:`edge_rows`."""
    edges = edge_rows(events, entities, threshold)
    return F.array_distinct(F.concat(F.transform(edges, lambda x: x.source), F.transform(edges, lambda x: x.target)))


def connected_node_count(events="events", entities="entities", threshold: float = 0.5) -> Column:
    """How many nodes of :func:`node_rows` are an end of some edge (node ids are unique)."""
    ids = F.transform(node_rows(events, entities, threshold), lambda n: n.node_id)
    return F.size(F.array_intersect(ids, edge_ends(events, entities, threshold)))


def connected_nodes(df: DataFrame, keys: list[str], threshold: float = 0.5) -> DataFrame:
    """The nodes of :func:`node_rows` that are an end of some edge, one row each.

    The edge ends are computed once per annotation row and compared after the
    nodes are exploded, so no array expression is re-evaluated per element.
    """
    staged = (df.select(*keys, edge_ends(threshold=threshold).alias("_ends"),
                        node_rows(threshold=threshold).alias("_nodes"))
              .select(*keys, "_ends", F.inline_outer("_nodes")))
    return (staged.where(F.col("node_id").isNotNull() & F.array_contains(F.col("_ends"), F.col("node_id")))
            .drop("_ends"))


def full_graph_rows(events="events", entities="entities") -> Column:
    """Event -> trigger, event -> argument entity group and group -> mention edges."""
    def edge(source, target, label, weight):
        return F.struct(source.alias("source"), target.alias("target"), label.alias("label"),
                        weight.cast("double").alias("weight"))

    def ev(i):
        return F.concat(F.lit("ev"), i.cast("string"))

    trig = F.flatten(F.transform(_events(events), lambda e, i: F.transform(_triggers(e), lambda t, j: edge(
        ev(i), F.concat(F.lit("tr"), i.cast("string"), F.lit("_"), j.cast("string")), F.lit("trigger"), F.lit(1.0)))))
    args = F.flatten(F.transform(_events(events), lambda e, i: F.transform(_arguments(e), lambda a: edge(
        ev(i), F.concat(F.lit("gr"), a.entity_index.cast("string")), a.role, a.score))))
    ments = F.flatten(F.transform(_entities(entities), lambda g, k: F.transform(_mentions(g), lambda m, j: edge(
        F.concat(F.lit("gr"), k.cast("string")),
        F.concat(F.lit("mn"), k.cast("string"), F.lit("_"), j.cast("string")), F.lit("mention"), F.lit(1.0)))))
    return F.concat(trig, args, ments)


# -- validation -----------------------------------------------------------------

def spans_match(text: Column, entities="entities", events="events") -> Column:
    """True when every mention and trigger lies inside ``text`` and its text is that substring."""
    spans = F.concat(F.flatten(F.transform(_entities(entities), _mentions)),
                     F.flatten(F.transform(_events(events), _triggers)))
    n = F.length(text)
    return F.forall(spans, lambda m: F.coalesce(
        (m.begin_offset >= 0) & (m.begin_offset < m.end_offset) & (m.end_offset <= n)
        & (text.substr(m.begin_offset + 1, m.end_offset - m.begin_offset) == m.text), F.lit(False)))
