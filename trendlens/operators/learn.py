"""Learning from stored posts: country classifier, topic clusters, forecasts, embeddings.

The naive Bayes model and the forecasts are plain grouped aggregations (sufficient
statistics), so training is one distributed pass. Clustering and embeddings use Spark ML,
which trains on the executors and keeps only the model (centres, vectors) on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.tokens import rank_within
from trendlens.session import broadcast_if_small, materialize

# Classes that the classifier scores side by side.
CLASS_BLOCK = 8


def naive_bayes_train(tokens: DataFrame, rows: DataFrame, label: str = "country_id") -> dict:
    """Multinomial naive Bayes with add-one smoothing.

    ``tokens`` has one row per word occurrence with its label; ``rows`` one row per training
    document. Returns the per-(token, class) counts and the per-class constants.
    """
    # The model table is used for the vocabulary, the class totals and every prediction.
    counts = materialize(tokens.groupBy("token", F.col(label).alias("cls")).agg(F.count(F.lit(1)).alias("cnt")))
    v = counts.select("token").distinct().count()
    per_class = counts.groupBy("cls").agg(F.sum("cnt").alias("tot"))
    docs = rows.groupBy(F.col(label).alias("cls")).agg(F.count(F.lit(1)).alias("docs"))
    classes = docs.join(per_class, "cls", "left").fillna(0, ["tot"]).orderBy("cls").collect()
    n_docs = sum(c["docs"] for c in classes)
    return {"counts": counts, "classes": [
        {"cls": c["cls"], "log_prior": math.log(c["docs"]) - math.log(n_docs),
         "log_denom": math.log(c["tot"] + v) if c["tot"] + v else 0.0} for c in classes]}


def naive_bayes_predict(model: dict, tokens: DataFrame, docs: DataFrame, key: list[str]) -> DataFrame:
    """Most probable class per document: key, predicted, log_score.

    log_score(c) = log prior(c) + sum over seen word occurrences of log P(t|c). Unseen words
    are ignored. Classes are scored in blocks, one column for each class of a block, so a
    word occurrence meets few rows however many classes know it. Ties go to the smallest class name.
    """
    classes = model["classes"]
    blocks = range(-(-len(classes) // CLASS_BLOCK))
    pad = [None] * (len(blocks) * CLASS_BLOCK - len(classes))
    names = F.lit([c["cls"] for c in classes])
    place = F.col("block") * CLASS_BLOCK
    by_block = (model["counts"].groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct(
                    F.array_position(names, F.col("cls")).cast("int"), F.log(F.col("cnt") + 1)))).alias("logs"))
                .withColumn("block", F.explode(F.lit(list(blocks))))
                .select("token", "block", *[F.coalesce(F.element_at("logs", place + i), F.lit(0.0)).alias(f"s{i}")
                                            for i in range(1, CLASS_BLOCK + 1)]))
    # The model is broadcast when it is small enough, so the words of the documents are
    # never shuffled by word (a common word would be a hot key).
    sums = (tokens.join(broadcast_if_small(by_block), "token").groupBy(*key, "block")
            .agg(F.count(F.lit(1)).alias("n_seen"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(1, CLASS_BLOCK + 1)]))

    def constant(name: str, i: int) -> Column:
        return F.element_at(F.array(*[F.lit(c and c[name]) for c in classes + pad]), place + i)

    # The last block's empty places have no score and are left out.
    scores = F.filter(F.array(*[F.struct(
        (F.col("n_seen") * constant("log_denom", i) - constant("log_prior", i) - F.col(f"s{i}")).alias("neg"),
        constant("cls", i).alias("cls")) for i in range(1, CLASS_BLOCK + 1)]), lambda x: x["neg"].isNotNull())
    seen = sums.select(*key, F.array_min(scores).alias("best")).groupBy(*key).agg(F.min("best").alias("best"))
    # Without a seen word only the priors count.
    neg, cls = min((-c["log_prior"], c["cls"]) for c in classes)
    return docs.select(*key).join(seen, key, "left").select(
        *key, F.coalesce("best.cls", F.lit(cls)).alias("predicted"), F.negative(F.coalesce("best.neg", F.lit(neg))).alias("log_score"))


def forecast_next_day(daily: DataFrame, targets: DataFrame, as_of, first_day, half_life: float = 7.0) -> DataFrame:
    """Least-squares linear trend over all days since ``first_day``, extended one day.

    ``daily`` has (country, date, token, n); missing days count 0. A day's weight halves
    with every ``half_life`` days of age. The fit needs two weighted sums per (country,
    token), so it is one grouped aggregate; the sums over the days alone are constants.
    """
    ages = range((as_of - first_day).days + 1)
    s0, sx, sxx = (sum(0.5 ** (age / half_life) * (-age) ** power for age in ages) for power in (0, 1, 2))
    age = F.datediff(F.lit(as_of), F.col("date"))
    weighted = F.pow(F.lit(0.5), age / F.lit(half_life)) * F.col("n")
    sums = (daily.where(F.col("date").between(F.lit(first_day), F.lit(as_of)))
            .join(targets, ["country", "token"], "left_semi")
            .groupBy("country", "token").agg(F.sum(weighted).alias("sy"), F.sum(-age * weighted).alias("sxy"),
                                             F.sum(F.when(age == 0, F.col("n")).otherwise(0)).alias("today")))
    # A single day has no slope.
    slope = (F.lit(s0) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(s0 * sxx - sx * sx if len(ages) > 1 else 1.0)
    pred = (F.col("sy") - slope * F.lit(sx)) / F.lit(s0) + slope
    return (targets.join(sums, ["country", "token"], "left")
            .select("country", "token", F.coalesce("today", F.lit(0)).cast("long").alias("today"),
                    F.coalesce(slope, F.lit(0.0)).cast("double").alias("slope"),
                    F.greatest(F.coalesce(pred, F.lit(0.0)), F.lit(0.0)).cast("double").alias("forecast")))


def topic_clusters(doc_tokens: DataFrame, k: int = 12, width: int = 1 << 18,
                   seed: int = 7, top_words: int = 10) -> DataFrame:
    """K-means topics over tf-idf word vectors of posts; each topic named by its top words.

    Words are hashed into ``width`` columns, so none is left out and no vocabulary is gathered.
    ``doc_tokens`` has (doc, tokens array). Output: cluster, n_posts, top_words (the most
    frequent words of the cluster's posts, ties by word).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        # The solver for sparse rows; choosing it automatically takes a pass over all posts.
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", solver="row"),
    ])
    doc_tokens = materialize(doc_tokens)  # every fitting pass reads it
    model = pipe.fit(doc_tokens)
    # Each post also counts as one null word, so that posts are given their cluster only once.
    words = F.concat("tokens", F.array(F.lit(None).cast("string")))
    counts = materialize(model.transform(doc_tokens).select("cluster", F.explode(words).alias("token"))
                         .groupBy("cluster", "token").agg(F.count(F.lit(1)).alias("n")))
    sizes = counts.where("token IS NULL").select("cluster", F.col("n").alias("n_posts"))
    top = rank_within(counts.where("token IS NOT NULL"), ["cluster"], [F.desc("n"), F.asc("token")], top_words)
    named = (top.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("rank", "token"))).alias("_l"))
             .select("cluster", F.array_join(F.transform("_l", lambda x: x["token"]), ", ").alias("top_words")))
    return sizes.join(named, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"), "n_posts", "top_words")


def word_vectors(sentences: DataFrame, size: int = 32, window: int = 5) -> DataFrame:
    """Word vectors from word sequences (column ``tokens``): token, vector.

    Counts each word with every word up to ``window`` positions away, weights the pairs by
    positive pointwise mutual information, and adds up a random sign vector for each
    context word. All of it is grouped sums: no word is left out and no vocabulary is gathered.
    Words that never have a neighbour get the zero vector.
    """
    ahead = (sentences.select(F.posexplode("tokens").alias("pos", "token"), "tokens")
             .select("token", F.explode_outer(F.slice("tokens", F.col("pos") + 2, window)).alias("context")))
    pairs = materialize(ahead.groupBy("token", "context").agg(F.count(F.lit(1)).alias("n")))
    near = pairs.where("context IS NOT NULL")
    both = materialize(near.union(near.select("context", "token", "n")).groupBy("token", "context").agg(F.sum("n").alias("n")))
    totals = both.groupBy("token").agg(F.sum("n").alias("total"))
    every = totals.agg(F.sum("total")).first()[0] or 1
    context = totals.select(F.col("token").alias("context"), F.col("total").alias("context_total"))
    weight = F.log(F.col("n") * F.lit(float(every)) / (F.col("total").cast("double") * F.col("context_total")))
    signs = F.xxhash64("context")
    weighted = (both.join(totals, "token").join(context, "context").select("token", signs.alias("signs"), weight.alias("w"))
                .where("w > 0"))
    sums = weighted.groupBy("token").agg(*[
        F.sum(F.when(F.expr(f"shiftright(signs, {i}) & 1") == 1, F.col("w")).otherwise(-F.col("w"))).alias(f"v{i}") for i in range(size)])
    words = pairs.select("token").distinct()
    return words.join(sums, "token", "left").select(
        "token", F.array(*[F.coalesce(f"v{i}", F.lit(0.0)) for i in range(size)]).alias("vector"))
