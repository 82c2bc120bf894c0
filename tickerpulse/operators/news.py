"""News hot words: decode, clean and tokenise articles, then rank event words per entity.

Pipeline: decode bodies -> clean -> tokenise (drop link-bearing articles,
bracketed text, stop words) -> term counts and unsmoothed IDF -> each title's
two highest-IDF words plus quoted phrases -> words credited to the stocks,
industries and sections tagged on the article -> ranks per entity -> rank
shifts against an earlier period -> the five best per entity.

Everything but non-UTF-8 decoding runs as built-in expressions. Decoding a
GBK body needs a codec Spark does not ship, so only the rows that are not
valid UTF-8 go through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.compute import compute_once
from tickerpulse.functions.timecols import hour_of
from tickerpulse.session import materialize

# Body markers of script or style residue; an article containing one is dropped.
SCRIPT_MARKERS = ("/*正文内嵌内容*/", "container", "title : {", "var ", "宋体")
ENTITY_PATTERN = r"&[a-zA-Z]{1,10};"
#: For word counts only the name of an entity goes; its semicolon stays and parts what it stood between.
ENTITY_NAME_PATTERN = r"&[a-zA-Z]{1,10}"
TAG_PATTERN = r"<[^>]*>"
OPEN_QUOTE, CLOSE_QUOTE = "“", "”"
ENTITY = ("kind", "entity")
ENTITY_KINDS = ("stock", "industry", "section")


@F.pandas_udf(T.StringType())
def _decode_gbk(content: pd.Series) -> pd.Series:
    return content.map(lambda b: None if b is None else bytes(b).decode("gbk", errors="replace"))


def decode_corpus(news: DataFrame) -> DataFrame:
    """Add ``charset`` and ``text``: UTF-8 when the bytes are valid UTF-8, else GBK."""
    as_text = F.col("content").cast("string")
    valid = F.coalesce(F.is_valid_utf8(as_text), F.lit(False))
    gbk = _decode_gbk(F.when(~valid, F.col("content")))
    return compute_once(news, charset=F.when(valid, F.lit("utf-8")).otherwise(F.lit("gbk")),
                        text=F.when(valid, as_text).otherwise(gbk))


def clean_body(text: Column, entity: str = ENTITY_PATTERN) -> Column:
    """Remove entities, tags, line breaks and tabs from a body."""
    t = F.regexp_replace(text, entity, "")
    t = F.regexp_replace(t, TAG_PATTERN, "")
    return F.regexp_replace(t, "[\r\n\t]", "")


def clean_news(news: DataFrame, markers=SCRIPT_MARKERS, entity: str = ENTITY_PATTERN) -> DataFrame:
    """Decoded, cleaned bodies; empty or script-laden articles dropped."""
    d = compute_once(decode_corpus(news), body=clean_body(F.col("text"), entity))
    bad = F.lit(False)
    for m in markers:
        bad = bad | F.col("body").contains(m)
    return d.where((F.col("body") != "") & ~bad).select("url", "ts", "title", "body")


def quoted_phrases(cleaned: DataFrame, keep: int = 2, min_len: int = 2, max_len: int = 8) -> DataFrame:
    """The first ``keep`` curly-quoted phrases of each title, kept when 2-8 characters."""
    pattern = f"{OPEN_QUOTE}([^{CLOSE_QUOTE}]*){CLOSE_QUOTE}"
    phrases = F.slice(F.regexp_extract_all(F.col("title"), F.lit(pattern), 1), 1, keep)
    out = cleaned.select("url", F.posexplode(phrases).alias("pos", "word"))
    return (out.where(F.length("word").between(min_len, max_len))
            .select("url", (F.col("pos") + 1).cast("int").alias("pos"), "word"))


def stop_words(entity_dict: DataFrame) -> DataFrame:
    """Trimmed stop words of the entity dictionary."""
    return (entity_dict.where(F.col("kind") == "stop")
            .select(F.trim(F.col("name")).alias("term")).distinct())


def tokenisable(cleaned: DataFrame) -> DataFrame:
    """Articles that reach tokenising: no 'http' in title or body."""
    return cleaned.where(~(F.col("title").contains("http") | F.col("body").contains("http")))


def _field_tokens(text: Column) -> Column:
    no_brackets = F.regexp_replace(text, r"(?s)\[.*\]", "")
    return F.regexp_extract_all(no_brackets, F.lit(r"\S+"), 0)


def tokenise(articles: DataFrame, stops: DataFrame) -> DataFrame:
    """(url, field, pos, term) for title and body tokens, stop words removed.

    ``pos`` is the position among the field's tokens before stop-word removal.
    Stop words are a bounded dictionary, so the anti-join broadcasts.
    """
    fields = articles.select("url", F.explode(F.array(
        F.struct(F.lit("title").alias("field"), _field_tokens(F.col("title")).alias("tokens")),
        F.struct(F.lit("body").alias("field"), _field_tokens(F.col("body")).alias("tokens")))).alias("f"))
    toks = fields.select("url", "f.field", F.posexplode("f.tokens").alias("pos", "term")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))
    return toks.join(stops, "term", "left_anti").select("url", "field", "pos", "term")


def term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term per article over title and body."""
    return tokens.groupBy("url", "term").agg(F.count(F.lit(1)).alias("tf"))


def idf(tokens: DataFrame, articles: DataFrame) -> DataFrame:
    """df and ln(N / df) per term; N counts every tokenised article, even token-less ones."""
    n = articles.select(F.count(F.lit(1))).scalar()
    df = tokens.select("url", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log(n.cast("double") / F.col("df")))


def title_keywords(tokens: DataFrame, idfs: DataFrame, k: int = 2) -> DataFrame:
    """Each title's ``k`` highest-IDF candidates (2+ characters, no digit).

    Ties go to the later token; titles with fewer than ``k`` candidates give nothing.
    """
    cand = (tokens.where((F.col("field") == "title") & (F.length("term") >= 2)
                         & ~F.col("term").rlike(r"\p{Nd}"))
            .join(idfs.select("term", "idf"), "term"))
    w = Window.partitionBy("url").orderBy(F.col("idf").desc(), F.col("pos").desc())
    ranked = (cand.withColumn("pick", F.row_number().over(w).cast("int"))
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("url"))))
    return ranked.where((F.col("n") >= k) & (F.col("pick") <= k)).select(
        "url", "pick", F.col("term").alias("word"), "idf")


def entity_vocabulary(entity_dict: DataFrame) -> DataFrame:
    """(kind, term): industry names, section names and stock terms from all member lists."""
    names = (entity_dict.where(F.col("kind").isin("industry", "section"))
             .select("kind", F.col("name").alias("term")))
    members = (entity_dict.where(F.col("kind").isin("industry", "section", "stock"))
               .select(F.lit("stock").alias("kind"),
                       F.explode(F.split(F.coalesce(F.col("members"), F.lit("")), ",")).alias("m"))
               .select("kind", F.trim("m").alias("term")).where(F.col("term") != ""))
    return names.unionByName(members).distinct()


def _terms_within(df: DataFrame, text: str, vocabulary: DataFrame) -> DataFrame:
    """``df`` joined with every vocabulary term that ``text`` holds, once for each place.

    Terms are indexed by their first two characters (one-character terms by that
    one), so a text has two rows per character whatever lengths terms have.
    """
    at = F.col("__at")
    places = df.withColumn("__at", F.explode(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))))).withColumn(
        "__key", F.explode(F.array(F.substring(text, at, F.lit(1)), F.substring(text, at, F.lit(2)))))
    terms = vocabulary.where(F.col("term") != "").withColumn("__key", F.substring("term", 1, 2))
    same = F.substring(F.col(text), at, F.length("term")) == F.col("term")
    return places.join(terms, "__key").where(same).drop("__at", "__key")


def entity_mentions(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Distinct dictionary terms of each kind found as substrings of an article's text.

    The text is the article's remaining tokens, title first, joined by single
    spaces. A term without white space can only occur inside one token, so
    those terms are matched against the substrings of the *distinct* tokens
    (an equi-join, no article x term pairs) and mapped back to articles; the
    rare terms that contain a space are matched against substrings of the
    joined texts.
    """
    plain = vocabulary.where(~F.col("term").rlike(r"\s"))
    spaced = vocabulary.where(F.col("term").rlike(r"\s"))
    distinct_tokens = tokens.select(F.col("term").alias("token")).distinct()
    token_hits = (_terms_within(distinct_tokens, "token", plain)
                  .select("token", "kind", "term").distinct())
    found = (tokens.select("url", F.col("term").alias("token")).distinct()
             .join(token_hits, "token").select("url", "kind", "term"))
    if not spaced.isEmpty():
        ordered = tokens.select("url", F.struct(
            F.when(F.col("field") == "title", 0).otherwise(1).alias("f"), "pos", "term").alias("t"))
        texts = ordered.groupBy("url").agg(F.array_join(
            F.transform(F.sort_array(F.collect_list("t")), lambda x: x["term"]), " ").alias("text"))
        found = found.unionByName(_terms_within(texts, "text", spaced)
                                  .select("url", "kind", "term"))
    return found.distinct().groupBy("url").agg(
        F.count_if(F.col("kind") == "industry").alias("industries"),
        F.count_if(F.col("kind") == "section").alias("sections"),
        F.count_if(F.col("kind") == "stock").alias("stocks"))


def collect_tags(tags: DataFrame) -> DataFrame:
    """Tag rows that name a stock, an industry and a section."""
    def filled(c):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    return tags.where(filled("stocks") & filled("industries") & filled("sections")).select(
        "url", "stocks", "industries", "sections", "tag_table")


def url_entities(collected: DataFrame) -> DataFrame:
    """Distinct (url, kind, entity) pairs from the tag lists."""
    parts = []
    for kind, col in (("stock", "stocks"), ("industry", "industries"), ("section", "sections")):
        parts.append(collected.select("url", F.lit(kind).alias("kind"),
                                      F.explode(F.split(F.col(col), ",")).alias("e")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (out.select("url", "kind", F.trim("e").alias("entity")).where(F.col("entity") != "")
            .distinct())


def event_words(keywords: DataFrame, phrases: DataFrame) -> DataFrame:
    """Title keywords and quoted phrases pooled as the articles' event words."""
    return keywords.select("url", "word").unionByName(phrases.select("url", "word"))


def entity_words(words: DataFrame, entities: DataFrame) -> DataFrame:
    """Count of each event word per tagged entity (a word repeated in an article counts each time)."""
    return (words.join(entities, "url").groupBy("kind", "entity", "word")
            .agg(F.count(F.lit(1)).alias("count")))


def rank_words(counts: DataFrame, top: int = 100, keys: tuple[str, ...] = ENTITY) -> DataFrame:
    """Rank by falling count per entity (ties share a rank, next rank skips); keep rank <= top."""
    w = Window.partitionBy(*keys).orderBy(F.col("count").desc())
    return (counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)
            .select(*keys, "word", "count", "rank"))


def rank_shift(current: DataFrame, previous: DataFrame, top: int = 5, keys: tuple[str, ...] = ENTITY) -> DataFrame:
    """Score = previous rank - current rank; keep the ``top`` best per entity.

    A word missing from the entity's previous list takes that list's size + 1
    as its previous rank; an entity with no previous list scores -rank.
    """
    sizes = previous.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    prev = previous.select(*keys, "word", F.col("rank").alias("__prev"))
    j = current.join(sizes, list(keys), "left").join(prev, [*keys, "word"], "left")
    score = (F.when(F.col("__size").isNull(), -F.col("rank"))
             .otherwise(F.coalesce(F.col("__prev"), F.col("__size") + 1) - F.col("rank")))
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("word").asc())
    return (j.withColumn("score", score.cast("int"))
            .withColumn("n", F.row_number().over(w).cast("int")).where(F.col("n") <= top)
            .select(*keys, "n", "word", "score", "count"))


def _in_windows(rows: DataFrame, window_hours: int, until: Column) -> DataFrame:
    """``rows`` once for each run whose window holds their ``hour``; runs are full ``run`` hours up to ``until``."""
    hours = lambda n: F.make_dt_interval(hours=F.lit(n))
    last = F.least(F.col("hour") + hours(window_hours), until)
    return rows.withColumn("run", F.explode(F.sequence(F.col("hour") + hours(1), last, hours(1)))).drop("hour")


def hourly_hot_words(cleaned: DataFrame, entity_dict: DataFrame, tags: DataFrame, window_hours: int = 48, top: int = 5) -> DataFrame:
    """The hot words of every full hour (``run``) that has news in the ``window_hours`` before it.

    The same as running the hot-word job hour by hour, against the ranks of the hour before.
    An article takes part in many runs but is tokenised once; document frequencies are
    added up by hour first, and ranks of two neighbouring hours are all that a run compares.
    """
    cleaned = cleaned.withColumn("hour", hour_of("ts"))
    until = F.lit(cleaned.agg(F.max("hour") + F.make_dt_interval(hours=F.lit(1))).first()[0])
    articles = tokenisable(cleaned)
    tokens = tokenise(articles, stop_words(entity_dict)).join(articles.select("url", "hour"), "url")
    title = tokens.where((F.col("field") == "title") & (F.length("term") >= 2) & ~F.col("term").rlike(r"\p{Nd}"))
    used = tokens.join(title.select("term").distinct(), "term", "left_semi").select("url", "term", "hour").distinct()
    by_hour = used.groupBy("term", "hour").agg(F.count(F.lit(1)).alias("n"))
    df = _in_windows(by_hour, window_hours, until).groupBy("run", "term").agg(F.sum("n").alias("df"))
    # The rarest of a run's terms are those of the highest inverse document frequency.
    title_of = Window.partitionBy("run", "url")
    picked = (_in_windows(title.select("url", "pos", "term", "hour"), window_hours, until).join(df, ["run", "term"])
              .withColumn("pick", F.row_number().over(title_of.orderBy("df", F.desc("pos")))).withColumn("n", F.count(F.lit(1)).over(title_of))
              .where((F.col("n") >= 2) & (F.col("pick") <= 2)).select("run", "url", F.col("term").alias("word")))
    quoted = _in_windows(quoted_phrases(cleaned).join(cleaned.select("url", "hour"), "url").select("url", "word", "hour"), window_hours, until)
    words = picked.unionByName(quoted.select("run", "url", "word"))
    keys = ("run", *ENTITY)
    counts = words.join(url_entities(collect_tags(tags)), "url").groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))
    ranks = materialize(rank_words(counts, keys=keys))
    before = ranks.withColumn("run", F.col("run") + F.make_dt_interval(hours=F.lit(1)))
    return rank_shift(ranks, before, top, keys)


def served_lives(writes: DataFrame, keys: tuple[str, ...], hours: int = 12, at: str = "run") -> DataFrame:
    """From when to when each entry is served that expires ``hours`` after its last write.

    A write before that extends the entry's life; one at the end or later begins another.
    """
    w = Window.partitionBy(*keys).orderBy(at)
    apart = F.unix_seconds(at) - F.unix_seconds(F.lag(at).over(w))
    life = F.sum(F.when(apart < hours * 3_600, 0).otherwise(1)).over(w)
    return (writes.withColumn("life", life).groupBy(*keys, "life")
            .agg(F.min(at).alias("served_from"), (F.max(at) + F.make_dt_interval(hours=F.lit(hours))).alias("served_until"),
                 F.count_distinct(at).alias("writes"), F.max("score").alias("best_score")).drop("life"))


class NewsPipeline:
    """The hot-word pipeline over one set of articles, stop words and tags.

    ``cleaned`` may be passed instead of raw articles (for example a time
    slice of articles cleaned once), since cleaning is per article.
    """

    def __init__(self, articles: DataFrame | None, entity_dict: DataFrame, tags: DataFrame | None = None,
                 materialize_cleaned: bool = True, cleaned: DataFrame | None = None):
        if cleaned is None:
            cleaned = clean_news(articles, entity=ENTITY_NAME_PATTERN)
            if materialize_cleaned:
                # Decoding and cleaning feed four branches; run them once.
                cleaned = materialize(cleaned)
        self.cleaned = cleaned
        self.articles = tokenisable(self.cleaned)
        self.tokens = tokenise(self.articles, stop_words(entity_dict))
        self.idf = idf(self.tokens, self.articles)
        self.keywords = title_keywords(self.tokens, self.idf)
        self.phrases = quoted_phrases(self.cleaned)
        self.tags = tags

    def words(self) -> DataFrame:
        return event_words(self.keywords, self.phrases)

    def entity_counts(self) -> DataFrame:
        return entity_words(self.words(), url_entities(collect_tags(self.tags)))

    def ranks(self, top: int = 100) -> DataFrame:
        return rank_words(self.entity_counts(), top)


def top_news_report(top_news: DataFrame, quotes: DataFrame,
                    missing_change: float = 1.7976931348623157e308) -> DataFrame:
    """Headlines with the day's price change and volume and a sentiment label.

    A change equal to ``missing_change`` (the feed's missing marker) means no
    quote. Quotes are reduced to one row per (date, code) before the join so
    a repeated quote cannot repeat a headline.
    """
    q = (quotes.dropDuplicates(["date", "code"])
         .select("date", "code", F.when(F.col("change") != missing_change, F.col("change")).alias("q_change"),
                 F.when(F.col("change") != missing_change, F.col("volume")).alias("q_volume")))
    label = (F.when(F.col("sentiment") == "0", "negative").when(F.col("sentiment") == "1", "positive")
             .otherwise("unknown"))
    j = top_news.withColumn("__order", F.monotonically_increasing_id()).join(q, ["date", "code"], "left")
    return j.select("date", F.date_format("date", "yyyy-MM").alias("month"), "url", "title",
                    label.alias("sentiment_label"), "heat", "code", F.col("q_change").alias("change"),
                    F.col("q_volume").alias("volume"), "__order")
