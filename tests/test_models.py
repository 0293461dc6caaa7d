"""Test that models beat their baselines on held-out orders and are free of target leakage."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.functions.orders import APPROVAL, CARRIER, DELIVERY, ESTIMATE, PURCHASE
from starloom.jobs import JOBS
from starloom.models import delivery_time, recommendations
from starloom.models.anomalies import unusual_orders
from starloom.models.category_guess import missing_category_guess
from starloom.models.complaints import review_complaint_topics
from starloom.models.demand import weekly_demand_forecast
from starloom.models.linear import fit_linear
from starloom.sources.raw import open_raw
from starloom.sources.warehouse import Warehouse
from tests.marketplace import generate_edge_case_tables
from tests.support import (
    query_with_shared_sql,
    assert_same_rows,
    at,
    index_by,
    read_source,
    collect_rows,
    write_source,
)

# Job name -> (prediction column, reference SQL for the remaining columns).
PREDICTIONS = {
    "delivery_days_estimate": (
        "predicted_days",
        """SELECT order_id, if(delivered, arrived_on - bought_on, NULL) AS actual_days
        FROM dated_orders WHERE bought_on >= '2018-05-01'""",
    ),
    "late_delivery_risk": (
        "late_probability",
        """SELECT order_id, if(delivered, arrived_on > promised_on, NULL)::BIGINT AS was_late
        FROM dated_orders WHERE bought_on >= '2018-05-01'""",
    ),
    "low_review_risk": (
        "low_probability",
        """SELECT order_id, (mean_score <= 2)::BIGINT AS was_low
        FROM kept_orders WHERE bought_on >= '2018-05-01'""",
    ),
    "repurchase_propensity": (
        "repurchase_probability",
        """SELECT customer_unique_id, count(*) FILTER (bought_on < '2018-06-01') AS past_orders,
            max(bought_on BETWEEN '2018-06-01' AND '2018-08-29')::BIGINT AS ordered_again
        FROM person_orders GROUP BY 1 HAVING past_orders > 0""",
    ),
    "weekly_demand_forecast": (
        "forecast_orders",
        """SELECT customer_state, DATE '2018-07-29' + 7 * range::INTEGER AS week_start,
            count(*) FILTER (floor((bought_on - DATE '2018-07-29') / 7) = range) AS actual_orders
        FROM all_orders, range(4) WHERE customer_state IS NOT NULL
        GROUP BY 1, 2 HAVING min(bought_on) < '2018-07-29'""",
    ),
}

PURCHASES_SQL = """SELECT DISTINCT customer_unique_id, product_id, bought_on < '2018-06-01' AS is_past
    FROM person_orders JOIN raw_order_items USING (order_id) WHERE product_id IS NOT NULL"""


def area_under_roc(rows: list[dict], score_col: str, label_col: str) -> float:
    labelled = pd.DataFrame(rows).dropna(subset=label_col)
    positive_ranks = labelled[score_col].rank()[labelled[label_col] == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled) - len(positive_ranks)
    )


def perturb_future_data(job: str) -> dict[str, list[dict]]:
    """Return the edge-case tables, altering or removing future data the job must not use."""
    tables = generate_edge_case_tables()
    cutoff = {
        "repurchase_propensity": "2018-06-01",
        "product_recommendations": "2018-06-01",
        "weekly_demand_forecast": "2018-07-29",
    }.get(job, "2018-05-01")
    orders = tables["raw_orders"]
    future_ids = {
        o["order_id"] for o in orders if o[PURCHASE] and o[PURCHASE] >= at(cutoff)
    }
    assert future_ids
    if "delivery" in job:
        timestamps = {
            APPROVAL: at("2018-04-01"),
            CARRIER: at("2018-04-20"),
            DELIVERY: at("2018-04-25"),
        }
        outcome = timestamps | {"order_status": "delivered"}
        perturbed = [
            order | outcome if order["order_id"] in future_ids else order
            for order in orders
        ]
        return tables | {"raw_orders": perturbed}
    label_table = "raw_order_reviews" if job == "low_review_risk" else "raw_orders"
    return tables | {
        label_table: [
            row for row in tables[label_table] if row["order_id"] not in future_ids
        ]
    }


def split_purchases(source: str) -> tuple[dict[str, set], dict[str, set]]:
    past, future = defaultdict(set), defaultdict(set)
    for row in query_with_shared_sql(source, PURCHASES_SQL):
        (past if row["is_past"] else future)[row["customer_unique_id"]].add(
            row["product_id"]
        )
    return past, future


def get_recommendations(spark, source: str) -> dict[str, list[str]]:
    recommended = defaultdict(list)
    result = recommendations.product_recommendations(spark, source)
    for customer, position, product in sorted(result.collect()):
        recommended[customer].append(product)
        assert len(recommended[customer]) == position
    return recommended


@pytest.mark.parametrize("job", PREDICTIONS)
def test_predictions_cover_edge_cases_without_leakage(
    spark, odd_source, tmp_path, request, job
):
    prediction_col, query = PREDICTIONS[job]
    result = JOBS[job](spark, odd_source)
    assert_same_rows(
        result.drop(prediction_col), query_with_shared_sql(odd_source, query)
    )
    predictions = collect_rows(result.drop(result.columns[-1]))
    upper_bound = 1 if prediction_col.endswith("probability") else 1000
    assert all(0 <= row[prediction_col] <= upper_bound for row in predictions)
    assert len({row[prediction_col] for row in predictions}) > 10

    request.getfixturevalue("spread_out")
    perturbed = JOBS[job](spark, write_source(tmp_path, **perturb_future_data(job)))
    assert_same_rows(perturbed.drop(perturbed.columns[-1]), predictions)


@pytest.mark.parametrize(
    ("job", "least"),
    [
        ("late_delivery_risk", 0.75),
        ("low_review_risk", 0.7),
        ("repurchase_propensity", 0.8),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(spark, large_sample, job, least):
    result = JOBS[job](spark, large_sample)
    assert area_under_roc(collect_rows(result), *result.columns[-2:]) >= least


def test_delivery_estimate_beats_median_baseline(spark, large_sample):
    query = """SELECT median(arrived_on - bought_on) AS days FROM dated_orders
        WHERE delivered AND greatest(arrived_on, bought_on) < '2018-05-01'"""
    median = query_with_shared_sql(large_sample, query)[0]["days"]
    result = pd.DataFrame(
        collect_rows(delivery_time.delivery_days_estimate(spark, large_sample))
    )
    mae = (result.predicted_days - result.actual_days).abs().mean()
    assert mae <= 0.75 * (median - result.actual_days).abs().mean()


def test_saved_model_scores_match_trained_model(spark, sample, tmp_path):
    scored = index_by(
        "order_id", delivery_time.late_delivery_risk(spark, sample, tmp_path)
    )
    query = """SELECT order_id FROM kept_orders WHERE bought_on IS NOT NULL AND arrived_on IS NULL
        AND order_status NOT IN ('canceled', 'unavailable')"""
    rescored = index_by(
        "order_id", delivery_time.open_order_risk(spark, sample, tmp_path)
    )
    assert (
        rescored.keys()
        == index_by("order_id", query_with_shared_sql(sample, query)).keys()
    )
    assert (
        Warehouse(spark, tmp_path).table(delivery_time.LATE_DELIVERY_MODEL).version()
        == 1
    )
    assert len(rescored.keys() & scored.keys()) > 50
    for order_id in rescored.keys() & scored.keys():
        assert (
            rescored[order_id]["late_probability"]
            == scored[order_id]["late_probability"]
        )


@pytest.mark.parametrize(
    "first_week", [date(2017, 9, 3), date(2018, 4, 8), date(2018, 7, 29)]
)
def test_forecast_error_within_tolerance_of_moving_average(
    spark, large_sample, first_week
):
    query = f"""SELECT customer_state, count(*) / 8 AS mean FROM all_orders
        WHERE DATE '{first_week}' - bought_on BETWEEN 1 AND 56 GROUP BY 1"""
    means = {
        row["customer_state"]: row["mean"]
        for row in query_with_shared_sql(large_sample, query)
    }
    result = pd.DataFrame(
        collect_rows(weekly_demand_forecast(spark, large_sample, first_week))
    )
    baseline_error = (
        (result.customer_state.map(means).fillna(0) - result.actual_orders).abs().sum()
    )
    assert (
        result.forecast_orders - result.actual_orders
    ).abs().sum() <= 1.1 * baseline_error


def test_recommendations_match_brute_force_without_leakage(
    spark, spread_out, odd_source, tmp_path
):
    past, _ = split_purchases(odd_source)
    buyer_counts = Counter(
        product for purchased in past.values() for product in purchased
    )
    products = read_source(odd_source)["raw_products"]
    get_category = {
        product["product_id"]: product["product_category_name"] for product in products
    }.get
    category_totals = Counter(map(get_category, buyer_counts.elements()))
    expected = {}
    for customer, purchased in past.items():
        affinity = Counter(
            category
            for category in map(get_category, purchased)
            if category is not None
        )
        scores = {
            product: affinity[get_category(product)]
            * (count / category_totals[get_category(product)])
            + recommendations.PRIOR_PRODUCTS * count / buyer_counts.total()
            for product, count in buyer_counts.items()
            if product not in purchased
        }
        if scores:
            expected[customer] = sorted(
                scores, key=lambda product: (-scores[product], product)
            )[:10]
    past_only_source = write_source(
        tmp_path, **perturb_future_data("product_recommendations")
    )
    assert (
        get_recommendations(spark, odd_source)
        == expected
        == get_recommendations(spark, past_only_source)
    )


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    past, future = split_purchases(large_sample)
    buyer_counts = Counter(
        product for purchased in past.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = get_recommendations(spark, large_sample)
    hits = 0
    baseline_hits = 0
    for customer in past.keys() & future.keys():
        hits += not future[customer].isdisjoint(recommended[customer])
        candidates = [
            product for product in bestsellers if product not in past[customer]
        ]
        baseline_hits += not future[customer].isdisjoint(candidates[:10])
    assert hits >= 2 * baseline_hits > 0


def test_category_predictions_are_accurate_and_calibrated(spark, sample):
    result = pd.DataFrame(collect_rows(missing_category_guess(spark, sample)))
    assert result.confidence.between(0, 1).all()
    assert set(result.guessed_category) <= set(result.product_category_name) - {None}
    labelled = result.dropna()
    accuracy = (labelled.guessed_category == labelled.product_category_name).mean()
    assert accuracy > 0.7 and labelled.confidence.mean() == pytest.approx(
        accuracy, abs=0.1
    )


@pytest.mark.parametrize("label", [None, "never_seen", "livros"])
def test_category_prediction_ignores_own_label(spark, odd_source, tmp_path, label):
    tables = generate_edge_case_tables()
    assert tables["raw_products"][0]["product_category_name"] != label
    tables["raw_products"][0]["product_category_name"] = label
    before, after = (
        index_by(
            "product_id",
            missing_category_guess(spark, source).drop("product_category_name"),
        )
        for source in (odd_source, write_source(tmp_path, **tables))
    )
    assert len(after) == len(tables["raw_products"]) and after["p0"] == before["p0"]


def test_sole_labelled_product_gets_no_prediction(spark, tmp_path):
    products = [
        {"product_id": "a", "product_category_name": "casa"},
        {"product_id": "b"},
    ]
    result = missing_category_guess(
        spark, write_source(tmp_path, raw_products=products)
    )
    assert sorted(result.collect()) == [
        ("a", "casa", None, None),
        ("b", None, "casa", 1.0),
    ]


def test_injected_multivariate_outliers_rank_first(spark, spread_out, tmp_path):
    rng, tables = random.Random(0), defaultdict(list)
    for i in range(400):
        order_id = str(i)
        price = rng.uniform(20, 400)
        delivery_days = rng.uniform(2, 30)
        payment = price + 10
        estimated_days = delivery_days * rng.uniform(1.4, 1.6)
        if i == 0:
            price, payment = 30.0, 380.0
        if i == 1:
            delivery_days, estimated_days = 3, 42
        purchased_at = at("2018-01-01")
        day_offsets = {
            PURCHASE: 0,
            CARRIER: 0,
            DELIVERY: delivery_days,
            ESTIMATE: estimated_days,
        }
        order = {"order_id": order_id}
        tables["raw_orders"].append(
            order | {k: purchased_at + timedelta(v) for k, v in day_offsets.items()}
        )
        tables["raw_order_items"].append(order | {"price": price, "freight_value": 10})
        if i < 390:
            tables["raw_order_payments"].append(order | {"payment_value": payment})
    tables["raw_orders"].append({"order_id": "blank"})
    ranked = unusual_orders(spark, write_source(tmp_path, **tables))
    first, second, *others, last = sorted(ranked.collect())
    top_feature = {row.order_id: row.oddest_figure for row in (first, second)}
    assert top_feature["0"] in ("paid", "value") and top_feature["1"] in (
        "shipping_time",
        "promised_time",
    )
    assert second.score > 2 * others[0].score
    assert last == (401, "blank", None, None, None)


def test_anomaly_ranking_covers_all_edge_case_orders(spark, odd_source):
    ranked = sorted(unusual_orders(spark, odd_source).collect())
    orders = read_source(odd_source)["raw_orders"]
    assert [row.position for row in ranked] == list(range(1, len(orders) + 1))
    scores = [float("-inf") if row.score is None else row.score for row in ranked]
    assert scores == sorted(scores, reverse=True)


def test_topic_model_separates_synthetic_complaints(spark, tmp_path):
    # The review texts are synthetic.
    words_by_delivery_date = {
        "2018-01-20": "courier depot waiting tracking",
        "2018-01-05": "cracked lid bent frame",
    }
    rng, orders, reviews = random.Random(0), [], []
    for i in range(120):
        delivery_date, words = list(words_by_delivery_date.items())[i % 3 == 0]
        order = {"order_id": str(i)}
        timestamps = {DELIVERY: at(delivery_date), ESTIMATE: at("2018-01-10")}
        orders.append(order | timestamps | {"order_status": "delivered"})
        message = "The " * i + ", ".join(rng.sample(words.upper().split(), 3))
        reviews += [order | {"review_score": 1, "review_comment_message": message}] * 2
        reviews.append(
            order | {"review_score": 5, "review_comment_message": "lovely gift"}
        )
    reviews.append(
        {"order_id": "unknown", "review_score": 2, "review_comment_title": "\U0001f620"}
    )
    source = write_source(tmp_path, raw_orders=orders, raw_order_reviews=reviews)
    delay, damage, unassigned = sorted(
        review_complaint_topics(spark, source, topics=2).collect()
    )
    for topic, words in zip((delay, damage), words_by_delivery_date.values()):
        assert set(topic.top_words.split(", ")[:4]) == set(words.split())
    assert (delay.all_complaints, delay.late_share_pct, delay.punctual_share_pct) == (
        80,
        100,
        0,
    )
    assert (
        damage.all_complaints,
        damage.late_share_pct,
        damage.punctual_share_pct,
    ) == (40, 0, 100)
    assert (unassigned.top_words, unassigned.all_complaints) == (None, 1)


def test_low_frequency_words_form_separate_topic(spark, tmp_path):
    # The review texts are synthetic.
    rng = random.Random(0)
    words = [
        "zz" + "".join(letters)
        for letters in itertools.product("bcdfghjklmnpqr", repeat=3)
    ]
    tokens = [word for _ in range(24) for word in rng.sample(words[:1_500], 1_500)]
    common_docs = [tokens[start : start + 12] for start in range(0, len(tokens), 12)]
    rare_docs = [rng.sample(words[1_500:2_200], 6) for _ in range(1_000)]
    assert max(Counter(itertools.chain(*rare_docs)).values()) < 24
    reviews = [
        {"order_id": str(n), "review_score": 1, "review_comment_message": " ".join(doc)}
        for n, doc in enumerate(common_docs + rare_docs)
    ]
    result = review_complaint_topics(
        spark, write_source(tmp_path, raw_order_reviews=reviews), 2
    )
    common_topic, rare_topic = sorted(result.collect())
    assert (common_topic.all_complaints, rare_topic.all_complaints) == (3_000, 1_000)
    assert set(rare_topic.top_words.split(", ")) <= set(words[1_500:])


def test_rare_tag_affects_prediction_at_high_cardinality(spark):
    rows = [([f"common{n % 300}"], n % 7) for n in range(6_000)] + [(["rare"], 50)] * 4
    train_df = spark.createDataFrame(rows, "tags array<string>, amount long")
    model = fit_linear(train_df, F.col("amount"), [], "tags", "gaussian", "expected")
    scored_df = (
        model.transform(train_df).select(F.col("tags")[0], "expected").distinct()
    )
    predictions = dict(scored_df.collect())
    assert predictions.pop("rare") > 35 and max(predictions.values()) < 10


def test_shipment_features_account_for_all_sellers(spark, tmp_path):
    def make_entity(prefix: str, name: str) -> dict:
        return {
            f"{prefix}_id": name,
            f"{prefix}_zip_code_prefix": name,
            f"{prefix}_state": name,
        }

    def make_geolocation(zip_prefix: str, lat: float) -> dict:
        return {
            "geolocation_zip_code_prefix": zip_prefix,
            "geolocation_lat": lat,
            "geolocation_lng": -45,
        }

    source = write_source(
        tmp_path,
        raw_orders=[
            {"order_id": "o", "customer_id": "near", PURCHASE: at("2018-01-01")}
        ],
        raw_customers=[make_entity("customer", "near")],
        raw_sellers=[make_entity("seller", "near"), make_entity("seller", "far")],
        raw_geolocation=[make_geolocation("near", -20), make_geolocation("far", -11)],
        raw_order_items=[
            {"order_id": "o", "order_item_id": item_id, "seller_id": seller}
            for item_id, seller in enumerate(["near", "far"])
        ],
    )
    raw = open_raw(spark, source)
    shipment = delivery_time.build_shipment_features(raw.orders, raw).first()
    assert (shipment.distance, shipment.lead_distance) == pytest.approx(
        (1, 0), abs=0.01
    )
    assert {"origin=near", "in_state=false"} <= set(shipment.tags)
