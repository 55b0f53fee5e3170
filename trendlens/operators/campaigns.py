"""Coordinated accounts: those that keep posting nearly the same texts within minutes of each other.

Posts are compared only where they can be copies. Two word sets that share enough words also
share one of the first few, in any fixed order of words; so posts meet by country, stretch of time
and such a word. Before posts are paired, accounts without enough posts that meet another account
are dropped again and again: a text that thousands share once makes no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import clean_text, wall_micros
from trendlens.operators.graph import components
from trendlens.operators.tokens import top_k, tokenize
from trendlens.session import broadcast_if_small, materialize

# How often accounts are dropped before posts are paired; each time takes one grouping.
PRUNINGS = 3
ACCOUNT = ["country", "author_id"]


def first_deliveries(posts: DataFrame) -> DataFrame:
    """Delivered posts with a country, each once for a country, as first delivered and with clean text."""
    first = F.min(F.struct("delivery_id", "author_id", "created_at", clean_text("text").alias("text"))).alias("p")
    return (posts.where("country_name IS NOT NULL").groupBy(F.col("country_name").alias("country"), "post_id").agg(first)
            .select("country", "post_id", "p.author_id", "p.created_at", "p.text"))


def word_sets(posts: DataFrame, stop_words: DataFrame, min_words: int) -> DataFrame:
    """Posts with at least ``min_words`` different words, as sorted hashes of these."""
    words = tokenize(posts, stop_words, text="text", country="country", keep=["country", "post_id", "author_id", "created_at"])
    sets = (words.groupBy("country", "post_id", "author_id", "created_at")
            .agg(F.array_sort(F.collect_set(F.xxhash64("token"))).alias("words")))
    return sets.where(F.size("words") >= min_words)


def _meeting_places(sets: DataFrame, seconds: int, percent: int) -> DataFrame:
    """Each post (``row``) once for each place where a copy of it would also be: a stretch of time and a word.

    A post belongs to its own stretch and to the next, so posts up to ``seconds`` apart share one.
    Sets with ``percent`` of their union in common differ by so few words that one of the
    first ``prefix`` words of each is shared.
    """
    size = F.size("words")
    prefix = size - F.ceil(size * F.lit(percent) / 100).cast("int") + 1
    own = F.floor(wall_micros("created_at") / (seconds * 1_000_000))
    return (sets.withColumn("own", own).withColumn("word", F.explode(F.slice("words", F.lit(1), prefix)))
            .withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") + 1)))
            .select("country", "stretch", "word", "row", "post_id", "author_id", "own"))


def _drop_loners(places: DataFrame, min_posts: int) -> DataFrame:
    """Leave out places with one account only, and then accounts with fewer than ``min_posts`` posts left."""
    place = ["country", "stretch", "word"]
    shared = places.groupBy(*place).agg(F.min("author_id").alias("a"), F.max("author_id").alias("b")).where("a <> b").select(*place)
    left = places.join(shared, place, "left_semi")
    busy = left.groupBy(*ACCOUNT).agg(F.count_distinct("post_id").alias("n")).where(F.col("n") >= min_posts).select(*ACCOUNT)
    return materialize(left.join(busy, ACCOUNT, "left_semi"))


def copied_posts(sets: DataFrame, seconds: int, percent: int, min_posts: int) -> DataFrame:
    """Pairs of posts of a country by different accounts that are copies: country and post_id, author_id of a and b.

    Only accounts that can have ``min_posts`` such posts take part. Each pair comes up once in either order.
    """
    sets = materialize(sets.withColumn("row", F.monotonically_increasing_id()))
    places = _meeting_places(sets, seconds, percent)
    for _ in range(PRUNINGS):
        places = _drop_loners(places, min_posts)
    # Word sets are long and a post has many places, so only places that are left get them.
    places = places.join(sets.select("row", "created_at", "words"), "row")

    def side(name: str) -> DataFrame:
        return places.select("country", "stretch", "word", F.struct("post_id", "author_id", "created_at", "own", "words").alias(name))

    both = F.size(F.array_intersect("a.words", "b.words"))
    apart = F.abs(wall_micros("a.created_at") - wall_micros("b.created_at"))
    pairs = side("a").join(side("b"), ["country", "stretch", "word"]).where(
        (F.col("a.author_id") < F.col("b.author_id")) & (apart <= seconds * 1_000_000)
        # Of the places where two posts meet, only the first shared word in the later one's stretch counts.
        & (F.col("stretch") == F.greatest("a.own", "b.own")) & (F.col("word") == F.array_min(F.array_intersect("a.words", "b.words")))
        & (100 * both >= percent * (F.size("a.words") + F.size("b.words") - both)))
    once = pairs.select("country", *(F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("post_id", "author_id")))
    turned = once.select("country", *(F.col(f"{c}_{o}").alias(f"{c}_{s}") for s, o in ("ab", "ba") for c in ("post_id", "author_id")))
    return materialize(once).unionByName(turned)


def _node(author: str) -> Column:
    return F.concat_ws("\u0001", "country", author)


def coordinated_accounts(posts: DataFrame, stop_words: DataFrame, minutes: int = 10, min_posts: int = 3,
                         percent: int = 80, min_words: int = 5) -> DataFrame:
    """Groups of accounts of a country linked by copied posts, one row per linked account.

    Posts are copies if they are at most ``minutes`` apart and share ``percent`` of their
    different words. Accounts are linked if each has ``min_posts`` copies of posts by the other.
    ``n_copies`` counts an account's posts that copy any post of its group.
    """
    sets = word_sets(first_deliveries(posts), stop_words, min_words)
    copies = copied_posts(sets, 60 * minutes, percent, min_posts)
    one_way = (copies.groupBy("country", "author_id_a", "author_id_b").agg(F.count_distinct("post_id_a").alias("n"))
               .where(F.col("n") >= min_posts))
    low, high = F.least("author_id_a", "author_id_b"), F.greatest("author_id_a", "author_id_b")
    links = (one_way.groupBy("country", low.alias("low"), high.alias("high")).agg(F.count(F.lit(1)).alias("ways")).where("ways = 2")
             .select(_node("low").alias("src"), _node("high").alias("dst")))
    group = materialize(components(links))
    inside = (copies.withColumn("id", _node("author_id_a")).join(group, "id")
              .join(group.select(F.col("id").alias("other"), F.col("component").alias("of_other")), F.col("other") == _node("author_id_b"))
              .where(F.col("component") == F.col("of_other")))
    accounts = inside.groupBy("country", F.col("author_id_a").alias("author_id"), "component").agg(F.count_distinct("post_id_a").alias("n_copies"))
    sizes = accounts.groupBy("component").agg(F.min("author_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return accounts.join(sizes, "component").select("country", "author_id", "group_id", "group_size", "n_copies")


def campaign_trends(posts: DataFrame, accounts: DataFrame, stop_words: DataFrame, as_of, min_count: int = 2, k: int = 10) -> DataFrame:
    """The two-day top words of each country with and without the posts of some ``accounts`` (country, author_id).

    One row for each word of either list, with its rank (null where it misses that list) and total in both.
    Both kinds of counts come from one grouping.
    """
    date = F.to_date("created_at")
    in_time = date.between(F.date_sub(F.lit(as_of), 1), F.lit(as_of))
    # Only texts of these two days are needed; which delivery comes first doesn't depend on the others.
    recent = first_deliveries(posts.withColumn("text", F.when(in_time, F.col("text")))).withColumn("date", date).where(in_time)
    listed = broadcast_if_small(accounts.select(*ACCOUNT, F.lit(True).alias("listed")))
    marked = recent.join(listed, ACCOUNT, "left").withColumn("clean", F.col("listed").isNull())
    words = tokenize(marked, stop_words, text="text", country="country", keep=["country", "date", "clean"])
    daily = words.groupBy("country", "date", "token").agg(F.count(F.lit(1)).alias("all"), F.count_if("clean").alias("clean"))
    totals = materialize(daily.groupBy("country", "token").agg(*(
        F.sum(F.when(F.col(c) >= min_count, F.col(c)).otherwise(0)).alias(f"total_{c}") for c in ("all", "clean"))))

    def ranks(kind: str) -> DataFrame:
        top = top_k(totals.where(F.col(f"total_{kind}") > 0), ["country"], f"total_{kind}", k)
        return top.select("country", "token", F.col("rank").cast("int").alias(f"rank_{kind}"))

    return (ranks("all").join(ranks("clean"), ["country", "token"], "full").join(totals, ["country", "token"])
            .select("country", "token", "rank_all", "rank_clean", "total_all", "total_clean"))
