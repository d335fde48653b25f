"""Tests for held-out model quality on sample and synthetic data, and for label leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tests import awkward_tables, planted_tables
from tests.support import (
    DAY_MS,
    MONDAY_MS,
    assert_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    require_sample_dir,
)
from trailmart.models.evaluation import area_under_roc, read_quality
from trailmart.models.topic_fit import fit_topics
from trailmart.models.topics import browsing_topics
from trailmart.plans.lineage import materialize
from trailmart.queries import models, sql, streams

CUTOFF_MS = MONDAY_MS + 14 * DAY_MS


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("planted"), planted_tables.build()
    )


@pytest.fixture(params=["sf0.01", "planted"])
def data_dir(request, planted_dir):
    return (
        planted_dir if request.param == "planted" else require_sample_dir(request.param)
    )


@pytest.fixture
def model_dir(tmp_path):
    return str(tmp_path / "model")


def auc(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_audience_lookalikes(spark, data_dir, model_dir):
    result = models.audience_lookalike_model(spark, data_dir, model_dir)
    held_out = result.where("held_out").toPandas()
    measured_auc = auc(held_out.is_member, held_out.p_member)
    assert measured_auc >= 0.65
    assert read_quality(spark, model_dir)["auc"] == pytest.approx(
        measured_auc, abs=0.01
    )


def test_purchase_propensity(spark, data_dir, model_dir):
    result = models.purchase_propensity_model(spark, data_dir, model_dir)
    labels_sql = """select uid, bool_or(event_type = 'buy' and p_date between 20241216 and 20241222)
        from shop_archive where uid is not null group by uid having min(p_date) <= 20241215"""
    assert_rows(
        result.select("uid", "bought"),
        collect_sorted_rows(run_sql(data_dir, labels_sql)),
    )
    predictions = result.toPandas()
    measured_auc = auc(predictions.bought, predictions.p_buy)
    assert measured_auc >= 0.58
    assert read_quality(spark, model_dir)["auc"] == pytest.approx(
        measured_auc, abs=0.01
    )


def test_recommender_beats_popularity_baseline(spark, data_dir, model_dir):
    events_sql = sql.item_events("shop_archive")
    interactions_sql = (
        f"select distinct uid, item, p_date <= 20241215 from {events_sql}"
    )
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for uid, item, is_train in collect_sorted_rows(
        run_sql(data_dir, f"{interactions_sql} where p_date is not null")
    ):
        (train_items if is_train else test_items)[uid].add(item)
    users_per_item = Counter(item for items in train_items.values() for item in items)
    popular_items = [item for item, _ in users_per_item.most_common()]

    result = models.item_recommender_model(spark, data_dir, model_dir).toPandas()
    assert set(result.uid) == train_items.keys()
    hits, baseline_hits = [], []
    for uid, ranked in result.sort_values("place").groupby("uid"):
        unseen_items = [item for item in popular_items if item not in train_items[uid]]
        assert (
            list(ranked.place) == list(range(1, 11))
            and ranked.score.is_monotonic_decreasing
        )
        assert len(set(ranked.item) & set(unseen_items)) == 10
        if relevant_items := test_items[uid] & set(unseen_items):
            hits.append(bool(relevant_items & set(ranked.item)))
            baseline_hits.append(bool(relevant_items & set(unseen_items[:10])))
    assert np.mean(hits) >= 0.3 and sum(hits) > sum(baseline_hits)
    assert read_quality(spark, model_dir)["hit_share"] == pytest.approx(np.mean(hits))


def test_film_ratings(spark, data_dir, model_dir):
    valid_ratings_sql = (
        "film_ratings where user_id + item_id is not null and rating between 1 and 5"
    )
    result = models.film_rating_model(spark, data_dir, model_dir)
    labels_sql = f"select user_id, item_id, avg(rating) from {valid_ratings_sql} and ts >= 1730419200 group by all"
    assert_rows(
        result.drop("predicted"), collect_sorted_rows(run_sql(data_dir, labels_sql))
    )
    [(train_mean,)] = collect_sorted_rows(
        run_sql(
            data_dir, f"select avg(rating) from {valid_ratings_sql} and ts < 1730419200"
        )
    )
    predictions = result.toPandas()
    rmse, baseline_rmse = (
        ((y_pred - predictions.actual) ** 2).mean() ** 0.5
        for y_pred in (predictions.predicted, train_mean)
    )
    assert predictions.predicted.between(1, 5).all() and rmse <= 0.9 * baseline_rmse
    expected_metrics = {"rmse": rmse, "rmse_of_mean": baseline_rmse}
    assert read_quality(spark, model_dir) == pytest.approx(expected_metrics)


def test_user_segments(spark, data_dir, model_dir):
    visit_hours_sql = f"""with {sql.STRICT_VISITS}
        select uid, hour({sql.utc_timestamp("ms")}) as hour from strict_visits where ms is not null"""
    visits = run_sql(data_dir, visit_hours_sql).to_pandas()
    profiles = pd.crosstab(visits.uid, visits.hour, normalize="index")
    users = (
        models.user_segments_model(spark, data_dir, model_dir)
        .toPandas()
        .set_index("uid")
    )
    users = users.loc[profiles.index]
    centroids = profiles.groupby(users.segment).mean()
    assert list(centroids.index) == list(range(8)) and users.n_visits.sum() == len(
        visits
    )

    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(users.distance, distances[np.arange(len(users)), users.segment])
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        users.distance.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    saved_segments = (
        spark.read.parquet(f"{model_dir}/segments").orderBy("segment").toPandas()
    )
    assert np.allclose(np.stack(saved_segments.mean_profile), centroids)
    assert list(saved_segments.n_users) == list(users.groupby("segment").size())


def test_domain_categories(spark, data_dir, model_dir):
    result = models.domain_category_model(spark, data_dir, model_dir)
    labels_sql = f"""with {sql.LOG_VISITS}, {sql.DOMAIN_CATEGORIES}
        select domain, domain[1] between 'a' and 'g',
               if(count(distinct category) = 1, min(category), null)
        from log_visits left join domain_categories using (domain)
        group by domain having count(distinct uid) >= 5"""
    assert_rows(
        result.drop("predicted_category"),
        collect_sorted_rows(run_sql(data_dir, labels_sql)),
    )
    domains = result.toPandas()
    test_set = domains[domains.held_out & domains.known_category.notna()]
    accuracy = (test_set.predicted_category == test_set.known_category).mean()
    assert domains.predicted_category.notna().all() and accuracy >= 0.4
    assert read_quality(spark, model_dir)["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("data_dir", ["sf0.1", "planted"], indirect=True)
def test_forecast(spark, data_dir):
    purchases_sql = f"select {sql.hour_start('timestamp')}, {sql.PURCHASES} from shop_archive group by 1"
    purchases_by_hour = Counter(
        dict(collect_sorted_rows(run_sql(data_dir, purchases_sql)))
    )
    start_ts = CUTOFF_MS // 1000
    predictions = (
        models.hourly_sales_forecast(spark, data_dir).orderBy("start_ts").toPandas()
    )
    assert list(predictions.start_ts) == [start_ts + 3600 * i for i in range(168)]
    assert list(predictions.purchases) == [
        purchases_by_hour[hour] for hour in predictions.start_ts
    ]
    train_mean = np.mean(
        [purchases_by_hour[start_ts - 3600 * i] for i in range(1, 505)]
    )
    assert (predictions.forecast >= 0).all()
    baseline_mae = (train_mean - predictions.purchases).abs().mean()
    assert (
        predictions.forecast - predictions.purchases
    ).abs().mean() <= 0.75 * baseline_mae


def test_topic_model_recovers_synthetic_interests(spark, model_dir):
    rng = np.random.default_rng(0)
    visits = [
        (f"{interest}-{i}", f"{interest}{rng.integers(8)}.example")
        for interest in ("cars", "food")
        for i in range(40)
        for _ in range(10)
    ]
    visits += [("cars-crawler", "cars0.example")] * 400
    visits_df = make_df(spark, "uid string, domain string", visits)
    result = browsing_topics(visits_df, model_dir, topics=2, leading=8).toPandas()
    assert np.allclose(result.groupby("uid").weight.sum(), 1) and len(result) == 2 * 81
    dominant_topics = result[result.weight > 0.8]
    assert len(dominant_topics) == 81
    for uid, top_domains in zip(dominant_topics.uid, dominant_topics.leading_domains):
        assert {domain[:4] for domain in top_domains} == {uid[:4]}


def test_topic_model_trains_on_all_users(spark, model_dir):
    visits_df = spark.range(8000).selectExpr(
        "string(id) as uid", "'site' || id % 1000 as domain"
    )
    browsing_topics(visits_df, model_dir, topics=2, updates=2)
    topics_matrix = (
        PipelineModel.load(f"{model_dir}/topics").stages[1].topicsMatrix().toArray()
    )
    assert np.allclose(topics_matrix.sum(axis=1), [8] * 1000)


def test_topic_model_matches_mllib_lda(spark):
    term_counts = [{(i * j) % 30: 1.0 + j for j in range(i % 5)} for i in range(1500)]
    vectors_rdd = spark.sparkContext.parallelize(
        [(Vectors.sparse(30, counts),) for counts in term_counts], 2
    )
    documents_df = materialize(vectors_rdd.toDF(["features"]))
    expected = LDA(k=3, optimizer="em", maxIter=7, docConcentration=[1.1], seed=1).fit(
        documents_df
    )
    actual = fit_topics(documents_df, n_domains=30, topics=3, updates=7)
    assert np.allclose(
        actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), 1e-9, 0
    )


def test_topic_model_iterations_do_not_shuffle_user_data(spark, model_dir):
    visits_df = spark.range(8000).selectExpr(
        "string(id) as uid", "'site' || id % 10 as domain"
    )
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty(30_000)
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle_bytes(n_iterations: int) -> int:
        bytes_before = get_total_shuffle_bytes()
        browsing_topics(visits_df, model_dir, topics=2, updates=n_iterations)
        return get_total_shuffle_bytes() - bytes_before

    one_double_per_user_bytes = 8 * 8000
    assert (
        measure_shuffle_bytes(5) - measure_shuffle_bytes(1) < one_double_per_user_bytes
    )


def test_streaming_gender_scores_meet_held_out_auc_threshold(spark, planted_dir):
    scores = streams.gender_scoring_stream(spark, planted_dir).toPandas()
    labeled = scores.merge(run_sql(planted_dir, "from client_profiles").to_pandas())
    test_set = labeled[
        labeled.held_out & (labeled.n_visits > 0) & labeled.gender.isin(["M", "F"])
    ]
    assert len(test_set) >= 100 and auc(test_set.gender == "M", test_set.p_male) >= 0.7


def test_auc_distinguishes_saturated_scores(spark):
    rows = [(1 - 1e-9, True), (1 - 2e-9, False), (0.5, True), (0.5, False), (0.1, None)]
    df = make_df(spark, "p double, outcome boolean", rows)
    assert area_under_roc(df, "p", df.outcome) == pytest.approx(2.5 / 4)
    assert area_under_roc(df.where("outcome"), "p", df.outcome) is None


@pytest.fixture(scope="module")
def other_answers_dir(spark, tmp_path_factory):
    """Write the edge-case tables with held-out labels and post-cutoff data altered to detect leakage."""
    tables = awkward_tables.build_tables()
    held_out_uids = [uid for uid in awkward_tables.USERS if uid[-1] in "0123"]
    tables["client_profiles"] = [
        row for row in tables["client_profiles"] if row[0] not in held_out_uids
    ]
    tables["client_profiles"] += [(uid, "F", 70) for uid in held_out_uids]
    tables["audience_lists"].append(("autousers", held_out_uids))
    tables["domain_cats"] = [
        (domain, "Changed" if "a" <= (domain or "") < "h" else category)
        for domain, category in tables["domain_cats"]
    ]
    tables["shop_archive"] += [
        (uid, "buy", "Toys", item, "1", CUTOFF_MS, 20241216)
        for uid in [*awkward_tables.USERS, "newcomer"]
        for item in ("Desk lamp", "Novelty")
    ]
    tables["film_ratings"] = [
        (
            user,
            film,
            6 - rating if rating is not None and (ts or 0) >= 1730419200 else rating,
            ts,
        )
        for user, film, rating, ts in tables["film_ratings"]
    ]
    return awkward_tables.write(tmp_path_factory.mktemp("other"), tables)


@pytest.mark.parametrize(
    "query, answers",
    [
        (models.gender_age_model, []),
        (models.audience_lookalike_model, ["is_member"]),
        (models.purchase_propensity_model, ["bought"]),
        (models.item_recommender_model, ["score"]),
        (models.film_rating_model, ["actual"]),
        (models.domain_category_model, ["known_category"]),
        (models.hourly_sales_forecast, ["purchases"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, other_answers_dir, query, answers
):
    expected = collect_sorted_rows(query(spark, awkward_dir).drop(*answers))
    assert expected and not any(None in row for row in expected)
    assert_rows(query(spark, other_answers_dir).drop(*answers), expected)
