"""Rule-based detectors: lexicon matching, finance events and key phrases.

They emit the nested annotation schemas that the reshaping operators read, so
the same downstream jobs work on their output or on imported detector output.
Offsets are 0-based characters into the text passed in, end exclusive.
Scores are rule heuristics in [0, 1], not model confidences.

Lexicon matching is an equi-join: every word run of a text, alone and with the
run after it, is joined to the lexicon entries that begin so, candidates are verified
against the text, and the leftmost-longest rule picks non-overlapping matches
inside each document.  No document is compared with the whole lexicon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions import text as tx
from corpusflow.functions.wordlists import ENGLISH_STOP_WORDS
from corpusflow.operators.joins import join_terms
from corpusflow.sources.tables import EVENT

WORD_RUN = r"[\p{L}\p{N}_]+"


PIECE = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+"


def word_run_rows(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """(key, idx, start, end, word, sep): every maximal run of letters, digits and
    underscores of each document, with its character offsets and the text
    between it and the previous run.

    The text is cut into alternating word and separator pieces; offsets are a
    running sum of piece lengths over a window per document, so the work per
    document is linear in its length.
    """
    pieces = (docs.select(key, F.posexplode_outer(F.regexp_extract_all(F.col(text_col), F.lit(PIECE), F.lit(0)))
                          .alias("pos", "piece")).where(F.col("piece").isNotNull()))
    w = Window.partitionBy(key).orderBy("pos")
    offsets = pieces.select(
        key, "pos", "piece",
        F.coalesce(F.sum(F.length("piece")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .cast("int").alias("start"),
        F.lag("piece").over(w).alias("prev"))
    words = offsets.where(F.col("piece").rlike(r"^[\p{L}\p{N}_]"))
    return words.select(key, F.row_number().over(Window.partitionBy(key).orderBy("pos")).alias("idx"), "start",
                        (F.col("start") + F.length("piece")).alias("end"), F.col("piece").alias("word"),
                        F.col("prev").alias("sep"))


# A sentence ends at . ! or ? followed by white space.
SENTENCE_BREAK = r"[.!?]\s+"


def prepare_lexicon(lexicon: DataFrame, surface_col: str, order_col: str, payload: list[str],
                    lower: bool = False) -> DataFrame:
    """(surface, first_words, lead, len, *payload): one entry per stripped surface, the
    smallest ``order_col`` winning when a surface has several entries.

    ``first_words`` are the first two word runs, or the only one; ``lead`` is
    the number of characters before them.  Surfaces without a letter, digit or
    underscore are left out.  With ``lower``, surfaces are lower-cased, and
    ``match_lexicon`` needs ``any_case``.
    """
    stripped = tx.strip_space(F.col(surface_col))
    entries = lexicon.select((F.lower(stripped) if lower else stripped).alias("surface"), F.length(stripped).alias("len"),
                             F.col(order_col).alias("_order"), *payload).where(F.col("surface") != "")
    best = entries.groupBy("surface").agg(F.min_by(F.struct("len", "_order", *payload), "_order").alias("b"))
    runs = F.regexp_extract_all("surface", F.lit(WORD_RUN), F.lit(0))
    return best.select("surface", "b.*").withColumnRenamed("_order", order_col).select(
        "surface", F.array_join(F.slice(runs, 1, 2), " ").alias("first_words"),
        F.length(F.regexp_extract("surface", r"^[^\p{L}\p{N}_]*", 0)).alias("lead"),
        "len", order_col, *payload).where(F.col("first_words") != "")


def match_lexicon(docs: DataFrame, key: str, text_col: str, lexicon: DataFrame, payload: list[str],
                  any_case: bool = False) -> DataFrame:
    """Leftmost-longest, non-overlapping lexicon matches in each document.

    A match is an exact occurrence not preceded or followed by a letter, digit
    or underscore; with ``any_case``, one that equals the lower-cased surface
    once lower-cased itself.  Offsets and text are those of the original.
    Returns (key, begin_offset, end_offset, text, *payload).
    """
    folded = F.lower if any_case else (lambda text: text)
    words = word_run_rows(docs, key, text_col)
    following = F.lead("word").over(Window.partitionBy(key).orderBy("idx"))
    begins = words.select(key, F.col("start").alias("_at"), "word", following.alias("_next")).select(
        key, "_at", F.explode_outer(F.array_distinct(F.array(
            folded(F.col("word")), folded(F.concat_ws(" ", "word", "_next"))))).alias("first_words"))
    cands = (begins.join(lexicon, "first_words").where(F.col("_at") >= F.col("lead"))
             .select(key, (F.col("_at") - F.col("lead")).alias("start"), "surface", "len", *payload))
    texts = docs.select(key, F.col(text_col).alias("_text"))
    end = F.col("start") + F.col("len")
    ok = ((folded(F.col("_text").substr(F.col("start") + 1, F.col("len"))) == F.col("surface"))
          & ((F.col("start") == 0) | ~F.col("_text").substr(F.col("start"), F.lit(1)).rlike(r"[\p{L}\p{N}_]"))
          & ((end >= F.length("_text")) | ~F.col("_text").substr(end + 1, F.lit(1)).rlike(r"[\p{L}\p{N}_]")))
    verified = cands.join(texts, key).where(ok).select(
        key, F.struct(F.col("start").alias("start"), (-F.col("len")).alias("neg_len"),
                      F.col("_text").substr(F.col("start") + 1, F.col("len")).alias("text"),
                      *[F.col(c) for c in payload]).alias("m"))
    per_doc = verified.groupBy(key).agg(F.array_sort(F.collect_list("m")).alias("ms"))
    m_type = per_doc.schema["ms"].dataType.simpleString()
    init = F.struct(F.lit(0).alias("last_end"), F.array().cast(m_type).alias("out"))
    chosen = F.aggregate("ms", init, lambda acc, m: F.when(
        m.start >= acc.last_end,
        F.struct((m.start - m.neg_len).alias("last_end"), F.concat(acc.out, F.array(m)).alias("out"))).otherwise(acc),
        lambda acc: acc.out)
    return (per_doc.select(key, F.inline_outer(chosen)).where(F.col("start").isNotNull())
            .select(key, F.col("start").cast("int").alias("begin_offset"),
                    (F.col("start") - F.col("neg_len")).cast("int").alias("end_offset"), "text", *payload))


# -- events -------------------------------------------------------------------

# Roles of an event's arguments by the entity's type and side of the trigger:
# (event type, entity type, 'before' or 'after') -> role.
ROLE_RULES = {
    ("BANKRUPTCY", "ORGANIZATION", "before"): "FILER",
    ("BANKRUPTCY", "ORGANIZATION", "after"): "FILER",
    ("EMPLOYMENT", "ORGANIZATION", "before"): "EMPLOYER",
    ("EMPLOYMENT", "ORGANIZATION", "after"): "EMPLOYER",
    ("EMPLOYMENT", "PERSON", "before"): "EMPLOYEE",
    ("EMPLOYMENT", "PERSON", "after"): "EMPLOYEE",
    ("CORPORATE_ACQUISITION", "ORGANIZATION", "before"): "INVESTOR",
    ("CORPORATE_ACQUISITION", "ORGANIZATION", "after"): "INVESTEE",
    ("INVESTMENT_GENERAL", "ORGANIZATION", "before"): "INVESTOR",
    ("INVESTMENT_GENERAL", "ORGANIZATION", "after"): "INVESTEE",
    ("CORPORATE_MERGER", "ORGANIZATION", "before"): "PARTICIPANT",
    ("CORPORATE_MERGER", "ORGANIZATION", "after"): "PARTICIPANT",
    ("IPO", "ORGANIZATION", "before"): "OFFEROR",
    ("IPO", "ORGANIZATION", "after"): "OFFEROR",
    ("RIGHTS_ISSUE", "ORGANIZATION", "before"): "OFFEROR",
    ("RIGHTS_ISSUE", "ORGANIZATION", "after"): "OFFEROR",
    ("SECONDARY_OFFERING", "ORGANIZATION", "before"): "OFFEROR",
    ("SECONDARY_OFFERING", "ORGANIZATION", "after"): "OFFEROR",
    ("SHELF_OFFERING", "ORGANIZATION", "before"): "OFFEROR",
    ("SHELF_OFFERING", "ORGANIZATION", "after"): "OFFEROR",
    ("TENDER_OFFERING", "ORGANIZATION", "before"): "OFFEROR",
    ("TENDER_OFFERING", "ORGANIZATION", "after"): "INVESTEE",
    ("STOCK_SPLIT", "ORGANIZATION", "before"): "COMPANY",
    ("STOCK_SPLIT", "ORGANIZATION", "after"): "COMPANY",
}
# Money amounts: the price of a deal, or the size of an offering.
for _ev in ("CORPORATE_ACQUISITION", "INVESTMENT_GENERAL", "CORPORATE_MERGER"):
    for _side in ("before", "after"):
        ROLE_RULES[(_ev, "MONETARY_VALUE", _side)] = "AMOUNT"
for _ev in ("IPO", "RIGHTS_ISSUE", "SECONDARY_OFFERING", "SHELF_OFFERING", "TENDER_OFFERING"):
    for _side in ("before", "after"):
        ROLE_RULES[(_ev, "MONETARY_VALUE", _side)] = "OFFERING_AMOUNT"
# Any event type: a person not covered above is a participant, a place the place.
DEFAULT_ROLES = {"PERSON": "PARTICIPANT", "LOCATION": "PLACE"}

# Words that scale a number into a money amount ("51 million").
AMOUNT_SCALES = ("thousand", "million", "billion", "trillion")


def match_amounts(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """(key, begin_offset, end_offset, text, entity_type, group_key) of amounts
    written as a number such as 51, 1.5 or 1,200, one space and a scale word;
    each distinct amount text of a document is its own entity group."""
    words = word_run_rows(docs, key, text_col)
    w = Window.partitionBy(key).orderBy("idx")
    digits = F.col("word").rlike(r"^[0-9]+$")
    # A run of digits goes on with the number before it when only a point or comma stands between.
    goes_on = F.coalesce(digits & F.col("sep").isin(".", ",") & F.lag(digits).over(w), F.lit(False))
    numbers = words.select(key, "idx", digits.alias("digits"), F.when(~goes_on, F.col("start")).alias("starts"),
                           F.lead("word").over(w).alias("next_word"), F.lead("sep").over(w).alias("next_sep"),
                           F.lead("end").over(w).alias("end"))
    begin = F.last("starts", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    hits = numbers.withColumn("start", begin).where(
        F.col("digits") & (F.col("next_sep") == " ") & F.lower("next_word").isin(list(AMOUNT_SCALES)))
    found = hits.select(key, "start", "end").join(docs.select(key, F.col(text_col).alias("_text")), key)
    text = F.col("_text").substr(F.col("start") + 1, F.col("end") - F.col("start"))
    return found.select(key, F.col("start").cast("int").alias("begin_offset"),
                        F.col("end").cast("int").alias("end_offset"), text.alias("text"),
                        F.lit("MONETARY_VALUE").alias("entity_type"),
                        (-F.abs(F.xxhash64(text)) - 1).alias("group_key"))


def _role(event_type: Column, entity_type: Column, side: Column) -> Column:
    expr = None
    for (ev, en, sd), role in ROLE_RULES.items():
        cond = (event_type == ev) & (entity_type == en) & (side == sd)
        expr = F.when(cond, role) if expr is None else expr.when(cond, role)
    for en, role in DEFAULT_ROLES.items():
        expr = expr.when(entity_type == en, role)
    return expr


def _mention(m, type_col, score=1.0) -> Column:
    return F.struct(m.begin_offset.alias("begin_offset"), m.end_offset.alias("end_offset"),
                    F.lit(score).alias("score"), m.text.alias("text"), type_col.alias("type"),
                    F.lit(1.0).alias("group_score"))


def merge_events(events: Column) -> Column:
    """Events that tell of the same thing as one event with all their triggers.

    Two events are the same if they have the same type and an argument in common,
    directly or through others.  Triggers are in text order; of equal arguments the
    best scored one stays.  Events without arguments stay as they are.
    """
    def parties(event: Column) -> Column:
        return F.transform(event.arguments, lambda a: a.entity_index)

    def same(a: Column, b: Column) -> Column:
        return (F.get(a.triggers, 0).type == F.get(b.triggers, 0).type) & F.arrays_overlap(parties(a), parties(b))

    def best(arguments: Column) -> Column:
        return F.filter(F.array_distinct(arguments), lambda a: ~F.exists(arguments, lambda b: (
            (b.entity_index == a.entity_index) & (b.role == a.role) & (b.score > a.score))))

    def joined(found: Column) -> Column:
        return F.struct(F.array_sort(F.flatten(F.transform(found, lambda e: e.triggers))).alias("triggers"),
                        best(F.flatten(F.transform(found, lambda e: e.arguments))).alias("arguments"))

    kind = f"array<{EVENT.simpleString()}>"
    merged = F.aggregate(events, F.array().cast(kind), lambda groups, event: F.concat(
        F.filter(groups, lambda g: ~F.coalesce(same(g, event), F.lit(False))),
        F.array(joined(F.concat(F.filter(groups, lambda g: F.coalesce(same(g, event), F.lit(False))), F.array(event))))).cast(kind))
    return F.array_sort(merged)


def assemble_events(docs: DataFrame, key: str, text_col: str, mentions: DataFrame, triggers: DataFrame) -> DataFrame:
    """Nested (key, entities, events) from entity mentions and trigger matches.

    Mentions of one gazetteer group form one entity group, ordered by first
    appearance.  Each trigger occurrence is an event; its arguments are the
    entity groups with a mention in the trigger's sentence, with a role from
    ``ROLE_RULES`` and a score that falls with the distance in sentences.
    """
    base = docs.select(key, F.col(text_col).alias("_text"))

    def with_sentence(df):
        before = F.col("_text").substr(F.lit(1), F.col("begin_offset"))
        return df.join(base, key).withColumn("sent", F.size(F.regexp_extract_all(before, F.lit(SENTENCE_BREAK), F.lit(0))))

    m = with_sentence(mentions).groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        "begin_offset", "end_offset", "text", "entity_type", "group_key", "sent"))).alias("ms"))
    t = with_sentence(triggers).groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        "begin_offset", "end_offset", "text", "event_type", "sent"))).alias("ts"))
    joined = base.join(m, key, "left").join(t, key, "left")
    # Stage the arrays as columns, so lambdas below refer to computed values
    # instead of re-evaluating the expressions for every element.
    joined = joined.select(
        key,
        F.coalesce(F.col("ms"), F.array().cast(m.schema["ms"].dataType.simpleString())).alias("ms"),
        F.coalesce(F.col("ts"), F.array().cast(t.schema["ts"].dataType.simpleString())).alias("ts"))
    joined = joined.withColumn("groups", F.array_distinct(F.transform("ms", lambda x: x.group_key)))
    ms, ts, groups = F.col("ms"), F.col("ts"), F.col("groups")
    entities = F.transform(groups, lambda g: F.struct(F.transform(
        F.filter(ms, lambda x: x.group_key == g), lambda x: _mention(x, x.entity_type)).alias("mentions")))
    def event(tr):
        args = F.transform(groups, lambda g, gi: F.struct(
            gi.alias("entity_index"),
            F.get(F.filter(ms, lambda x: x.group_key == g), 0).alias("first"),
            F.array_min(F.transform(F.filter(ms, lambda x: x.group_key == g),
                                    lambda x: F.abs(x.sent - tr.sent))).alias("gap")))
        kept = F.filter(args, lambda a: a.gap <= 1)
        return F.struct(
            F.array(_mention(tr, tr.event_type)).alias("triggers"),
            F.filter(F.transform(kept, lambda a: F.struct(
                a.entity_index.alias("entity_index"),
                _role(tr.event_type, a.first.entity_type,
                      F.when(a.first.begin_offset < tr.begin_offset, "before").otherwise("after")).alias("role"),
                F.when(a.gap == 0, 1.0).otherwise(0.6).alias("score"))), lambda a: a.role.isNotNull())
            .alias("arguments"))

    return joined.select(key, entities.alias("entities"), F.transform(ts, event).alias("events"))


# -- key phrases ----------------------------------------------------------------

def phrase_words(docs: DataFrame, key: str, text_col: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(key, pid, start, end, word) of the non-stop words of each document, with
    a phrase number: a phrase is a run of consecutive non-stop words separated
    only by white space (RAKE candidates)."""
    rows = word_run_rows(docs, key, text_col).withColumn("word", F.lower("word"))
    rows = rows.withColumn("is_stop", F.col("word").isin(list(stop_words)))
    w = Window.partitionBy(key).orderBy("idx")
    brk = (F.col("idx") == 1) | ~F.coalesce(F.col("sep"), F.lit("")).rlike(r"^\s*$")
    new_phrase = (brk | F.coalesce(F.lag("is_stop").over(w), F.lit(True))) & ~F.col("is_stop")
    tagged = rows.withColumn("_new", new_phrase.cast("int"))
    tagged = tagged.withColumn("pid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return tagged.where(~F.col("is_stop")).select(key, "pid", "start", "end", "word")


def key_phrases(docs: DataFrame, key: str, text_col: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(key, key_phrases) with RAKE scoring over the whole corpus.

    A word's score is its degree (summed lengths of the phrases it occurs in)
    over its frequency, counted over all documents; a phrase scores the sum of
    its words, divided by the document's best phrase so scores lie in (0, 1].
    """
    words = phrase_words(docs, key, text_col, stop_words)
    phrases = words.groupBy(key, "pid").agg(
        F.min("start").alias("begin_offset"), F.max("end").alias("end_offset"),
        F.collect_list("word").alias("words"))
    phrases = phrases.withColumn("n", F.size("words"))
    word_stats = (phrases.select(F.explode("words").alias("word"), "n")
                  .groupBy("word").agg((F.sum("n") / F.count(F.lit(1))).alias("ws")))
    in_phrases = phrases.select(key, "pid", "begin_offset", "end_offset", F.explode("words").alias("word"))
    scored = (join_terms(in_phrases, word_stats, "word", key).groupBy(key, "pid", "begin_offset", "end_offset")
              .agg(F.sum("ws").alias("raw")))
    texts = docs.select(key, F.col(text_col).alias("_text"))
    per_doc = scored.join(texts, key).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("begin_offset", "end_offset", "raw",
                                             F.col("_text").substr(F.col("begin_offset") + 1,
                                                                   F.col("end_offset") - F.col("begin_offset"))
                                             .alias("text")))).alias("ps"))
    best = F.array_max(F.transform("ps", lambda p: p.raw))
    out = F.transform("ps", lambda p: F.struct(
        p.begin_offset.cast("int").alias("begin_offset"), p.end_offset.cast("int").alias("end_offset"),
        F.round(p.raw / best, 4).alias("score"), p.text.alias("text")))
    return docs.select(key).join(per_doc.select(key, out.alias("key_phrases")), key, "left").select(
        key, F.coalesce("key_phrases", F.array().cast(
            "array<struct<begin_offset:int,end_offset:int,score:double,text:string>>")).alias("key_phrases"))
