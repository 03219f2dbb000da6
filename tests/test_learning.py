"""Tests that models are accurate on held-out data and that held-out labels do not leak into training."""

import math
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinfold import StoredTables, Thresholds
from kinfold.functions.identity import normalized_identity_columns
from kinfold.plans.identity.people import build_identity_clusters
from kinfold.plans.identity.records import clean_customer_records
from kinfold.plans.learning import jobs, matcher, predictions, resolution
from kinfold.plans.learning.models import LinearModel
from tests.support import (
    make_a_transaction,
    make_b_transaction,
    to_multiset,
    run_sql_definition,
    person,
    write_tables,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def f1_score(label_pairs):
    return (
        2
        * sum(y_true and y_pred for y_true, y_pred in label_pairs)
        / sum(y_true + y_pred for y_true, y_pred in label_pairs)
    )


def assert_same_predictions(actual, expected, keys, column):
    actual, expected = (
        {row[:-1]: row[-1] for row in df.select(*keys, column).collect()}
        for df in (actual, expected)
    )
    assert actual == pytest.approx(expected, rel=1e-6)


@pytest.fixture(scope="module")
def trained(spark, medium_data, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("models"))
    return f"{output}/matcher", jobs.learn_identity_match(spark, medium_data, output)


def test_match_weights_equal_brute_force_em_estimates(spark, awkward_data):
    records = run_sql_definition(awkward_data, "clean_identities")
    a_identities, c_identities = (
        {row[2:8] for row in records if row[0] == source and row[8]} for source in "AC"
    )
    agreements = np.array(
        [
            [a[i] == c[i] for i in range(3)]
            for a in a_identities
            for c in c_identities
            if a[5] == c[5]
        ]
    )
    prior = 0.1
    m = np.full(3, 0.9)
    u = np.full(3, 0.1)
    for _ in range(20):
        odds = (
            prior
            / (1 - prior)
            * ((m / u) ** agreements * ((1 - m) / (1 - u)) ** ~agreements).prod(axis=1)
        )
        posterior = odds / (1 + odds)
        estimates = (
            posterior.mean(),
            np.average(agreements, 0, posterior),
            np.average(agreements, 0, 1 - posterior),
        )
        prior, m, u = (np.clip(value, 0.000001, 0.999999) for value in estimates)
    rows = jobs.estimate_match_weights(spark, awkward_data).collect()
    assert [row.field_name for row in rows] == ["fname", "lname", "street_address"]
    for index, row in enumerate(rows):
        assert row[1:] == pytest.approx((m[index], u[index], prior, len(agreements)))


def test_matcher_has_high_f1_on_held_out_reviews(trained):
    held_out = (
        trained[1]
        .where("data_role = 'test'")
        .select("same_person", "predicted")
        .collect()
    )
    assert len(held_out) > 200
    assert f1_score(held_out) > 0.9


def test_matcher_has_no_label_leakage_and_saved_model_reproduces_scores(
    spark, medium_data, trained
):
    model_path, scored_df = trained
    tables = StoredTables(spark, medium_data)
    flipped_label = F.col("same_person") == (
        F.col("reviewed_on") < matcher.TRAINING_CUTOFF
    )
    pairs_df = matcher.get_reviewed_pairs(
        tables["match_reviews"].withColumn("same_person", flipped_label)
    )
    features_df = matcher.with_match_features(
        pairs_df, matcher.normalize_for_matching(clean_customer_records(tables))
    ).checkpoint()
    for model in (
        matcher.fit_matcher(features_df),
        LinearModel.load(spark, model_path),
    ):
        assert_same_predictions(
            matcher.with_match_predictions(features_df, model),
            scored_df,
            ["review_id"],
            "match_probability",
        )


def test_probabilistic_resolution_outperforms_exact_clustering_on_held_out_reviews(
    spark, medium_data, trained
):
    tables = StoredTables(spark, medium_data)
    reviews = (
        matcher.get_reviewed_pairs(tables["match_reviews"])
        .where("data_role = 'test'")
        .collect()
    )

    def compute_pairwise_f1(clusters_df):
        person_ids = {row[:2]: row[2:4] for row in clusters_df.collect()}
        return f1_score(
            [
                (
                    row.same_person,
                    person_ids.get(row.a, "a") == person_ids.get(row.b, "b"),
                )
                for row in reviews
            ]
        )

    normalized_df = matcher.normalize_for_matching(clean_customer_records(tables))
    resolved_df = resolution.resolve_people(
        normalized_df, LinearModel.load(spark, trained[0])
    )
    assert (
        compute_pairwise_f1(resolved_df)
        > 0.9
        > compute_pairwise_f1(build_identity_clusters(clean_customer_records(tables)))
    )


def test_spend_is_aggregated_across_misspelled_accounts_but_not_household_members(
    spark, tmp_path, trained
):
    # The identities and the typo are synthetic.
    data_dir = write_tables(
        tmp_path,
        a_customers=[(1, *person("Kowalska"), "1")] * 2
        + [(2, *person("Kowalska", fname="Barbara"), "1")],
        a_transactions=[
            make_a_transaction(1, 60),
            make_a_transaction(2, 60),
            make_a_transaction(3, 999),
        ],
        b_customers=[(7, *person("Kowlaska", fname="Lucja"))],
        b_transactions=[make_b_transaction(7, 60), make_b_transaction(8, 101)],
        cust_info=[
            (4, *person("Kowalska", street=""), 2000, "o", ""),
            (5, *person("Bogata", "Wólka 9", "Teresa"), 9000, "O", ""),
        ],
    )
    audience_df = jobs.probabilistic_audience(
        spark, data_dir, Thresholds(1000, 100, 5000), saved_matcher=trained[0]
    )
    assert to_multiset(
        audience_df.select(
            "source",
            "id",
            "lname",
            "est_income",
            "purchases",
            "accounts",
            "qualified_by",
        )
    ) == to_multiset(
        [
            ("A", 1, "KOWALSKA", 2000, Decimal(120), 3, "both"),
            ("B", 8, None, None, Decimal(101), 1, "spend"),
        ]
    )


def test_match_probability_is_independent_of_identity_count_per_account(
    spark, tmp_path, trained
):
    sizes = [2, 2000, 2001, 20_000]
    non_matching_rows = [
        (size, *person(f"N{n}", f"Wólka {n}", "Ewa", "10000"), "")
        for size in sizes
        for n in range(size - 1)
    ]
    data_dir = write_tables(
        tmp_path,
        a_customers=non_matching_rows
        + [(size, *person("Kowalska"), "") for size in sizes],
        b_customers=[(1, *person("Kowlaska"))],
        match_reviews=[(size, size, 1, None, None, date(2023, 1, 1)) for size in sizes],
    )
    tables = StoredTables(spark, data_dir)
    normalized_df = matcher.normalize_for_matching(clean_customer_records(tables))
    features_df = matcher.with_match_features(
        matcher.get_reviewed_pairs(tables["match_reviews"]), normalized_df
    )
    scored_pairs = matcher.with_match_predictions(
        features_df, LinearModel.load(spark, trained[0])
    ).collect()
    assert len(scored_pairs) == len(sizes)
    (probability,) = {row.match_probability for row in scored_pairs}
    assert probability > 0.9


def test_resolution_ignores_id_order_and_does_not_merge_on_name_alone(
    spark, tmp_path, trained
):
    # Two synthetic households that differ only in the sort order of the other member's ID,
    # plus two people with the same name in one district.
    def make_household(lname, street, first_id, housemate_id):
        names = {first_id: "Łucja", first_id + 2: "Łucaj", housemate_id: "Leokadia"}
        return [
            (custid, *person(lname, street, fname, postcode=None))
            for custid, fname in names.items()
        ]

    same_name_rows = [
        (31, *person("Nowak", "Długa 1", "Jan", "90001")),
        (32, *person("Nowak", "Polna 77", "Jan", "90450")),
    ]
    rows = (
        make_household("Kowalska", "Krótka 5", 5, 9)
        + make_household("Zielińska", "Ogrodowa 12", 15, 11)
        + same_name_rows
    )
    records_df = clean_customer_records(
        StoredTables(spark, write_tables(tmp_path, b_customers=rows))
    )
    resolved_df = resolution.resolve_people(
        matcher.normalize_for_matching(records_df), LinearModel.load(spark, trained[0])
    )
    expected = {5: 5, 7: 5, 9: 9, 11: 11, 15: 15, 17: 15, 31: 31, 32: 32}
    assert dict(resolved_df.select("id", "person_id").collect()) == expected


def get_same_name_candidates(spark, data_dir, addresses):
    rows = [
        (custid, *person("Nowak", street, "Jan", postcode))
        for custid, (street, postcode) in enumerate(addresses)
    ]
    normalized_df = matcher.normalize_for_matching(
        clean_customer_records(
            StoredTables(spark, write_tables(data_dir, b_customers=rows))
        )
    )
    return resolution._find_block_candidates(
        normalized_df.select("account", matcher.record())
    )


def test_large_name_block_retains_all_linkable_pairs(spark, tmp_path, monkeypatch):
    # Synthetic street addresses: misspelled, truncated, unrelated and null.
    streets = [
        "Długa 1",
        "Dluga 17",
        "Długa 17 oficyna",
        "Dlug",
        "Polna 3",
        "Rolna 8",
        "Ogrodowa 12",
        "Krótka 5",
        None,
    ]
    rng = random.Random(0)
    addresses = [
        (rng.choice(streets), rng.choice([*map(str, range(90001, 90020)), None]))
        for _ in range(60)
    ]

    def get_linkable_pairs(block_size_threshold):
        monkeypatch.setattr(resolution, "FEW_NAMESAKES", block_size_threshold)
        pairs_df = matcher.with_record_features(
            get_same_name_candidates(
                spark, tmp_path / str(block_size_threshold), addresses
            )
        )
        return set(
            map(
                frozenset,
                pairs_df.where("name_elsewhere = 0").select("a", "b").collect(),
            )
        )

    assert get_linkable_pairs(5) == get_linkable_pairs(100)


def test_same_name_at_different_addresses_yields_only_self_pairs(spark, tmp_path):
    rng = random.Random(0)
    addresses = [
        ("".join(rng.choices("ABCDEFGHIJKLMNOP", k=18)), str(10_000 + i))
        for i in range(20_000)
    ]
    candidates_df = get_same_name_candidates(spark, tmp_path, addresses)
    assert candidates_df.agg(
        F.count("*"), F.count_if(F.col("a") != F.col("b"))
    ).first() == (5 * len(addresses), 0)


def test_identities_without_shared_blocking_key_are_excluded_from_pair_join(
    spark, tmp_path, monkeypatch
):
    # Synthetic identities; only the first has a duplicate account, with a misspelled street.
    rng = random.Random(0)
    join_row_counts = []
    original_pair_join = resolution.pair_join
    identities = [
        ["".join(rng.choices("ABCDEFGHIJKLMNOP", k=12)) for _ in range(3)]
        for _ in range(2_000)
    ]
    identities.append([identities[0][0], f"{identities[0][1]}X", identities[0][2]])
    rows = [(custid, *person(*fields)) for custid, fields in enumerate(identities)]
    tables = StoredTables(spark, write_tables(tmp_path, b_customers=rows))

    def pair_join_spy(left, right, on):
        join_row_counts.append(right.count())
        return original_pair_join(left, right, on)

    monkeypatch.setattr(resolution, "pair_join", pair_join_spy)
    model = LinearModel(True, -5.0, {"name_and_street": 10.0})
    resolved_df = resolution.resolve_people(
        matcher.normalize_for_matching(clean_customer_records(tables)), model
    )
    assert to_multiset(
        resolved_df.where("id != person_id").select("id", "person_id")
    ) == to_multiset([(2_000, 0)])
    assert 0 < max(join_row_counts) < 100


def test_income_model_outperforms_median_baseline(spark, medium_data):
    pdf = to_pandas(jobs.learn_missing_income(spark, medium_data))
    train_pdf = pdf[pdf.data_role == "train"]
    test_pdf = pdf[pdf.data_role == "test"]

    def mean_absolute_log_error(predicted):
        return np.log(predicted / test_pdf.known_income).abs().mean()

    assert mean_absolute_log_error(
        test_pdf.predicted_income
    ) < 0.85 * mean_absolute_log_error(train_pdf.known_income.median())


def test_income_model_uses_only_training_set_incomes(spark, medium_data):
    tables = dict(StoredTables(spark, medium_data))
    train_keys_df = (
        tables["a_customers"]
        .where("custid % 5 != 0")
        .select(F.xxhash64(*normalized_identity_columns()).alias("key"))
    )
    is_train = F.xxhash64(*normalized_identity_columns()).isin(
        [row.key for row in train_keys_df.collect()]
    )
    perturbed_df = tables["cust_info"].withColumn(
        "est_income", F.col("est_income") * F.when(is_train, 1).otherwise(50)
    )
    results = [
        predictions.predict_missing_incomes(inputs)
        for inputs in (tables, {**tables, "cust_info": perturbed_df})
    ]
    assert_same_predictions(*results, ["custid"], "predicted_income")
    assert to_multiset(results[0].select("known_income")) != to_multiset(
        results[1].select("known_income")
    )


def test_home_ownership_is_predicted_without_label_leakage(spark, medium_data):
    result_df = jobs.learn_own_or_rent(spark, medium_data)
    test_pdf = to_pandas(result_df.where("data_role = 'test'"))
    assert roc_auc(test_pdf.known_status == "O", test_pdf.own_probability) > 0.7

    masked_label = F.when(F.col("id") % 5 == 0, "U").otherwise(F.col("own_or_rent"))
    masked_result_df = predictions.predict_home_ownership(
        StoredTables(spark, medium_data)["cust_info"].withColumn(
            "own_or_rent", masked_label
        )
    )
    assert_same_predictions(masked_result_df, result_df, ["id"], "own_probability")


def test_future_spenders_are_predicted_without_label_leakage(spark, medium_data):
    result_df = jobs.learn_future_spenders(spark, medium_data)
    test_pdf = to_pandas(result_df.where("data_role = 'test'"))
    assert roc_auc(test_pdf.passed, test_pdf.pass_probability) > 0.9

    tables = StoredTables(spark, medium_data)
    cutoff_date = predictions.FEATURE_CUTOFF
    is_train_or_before_cutoff = (F.col("custid") % 5 != 0) | (
        F.col("received_on") < cutoff_date
    )
    ledgers = {
        name: tables[name].where(is_train_or_before_cutoff)
        for name in ("a_transactions", "b_transactions")
    }
    masked_result_df = predictions.predict_future_spenders(
        ledgers, 300_000, cutoff_date
    )
    assert_same_predictions(
        masked_result_df, result_df, ["source", "custid"], "pass_probability"
    )


def test_customer_segments_are_compact_and_converged(spark, medium_data):
    result_df = jobs.learn_customer_segments(spark, medium_data)
    assert to_multiset(result_df.drop("segment")) == to_multiset(
        run_sql_definition(medium_data, "buying_habits")
    )
    pdf = to_pandas(result_df)
    features = np.log1p(
        pdf[["recency_days", "purchase_days", "spend"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        < 0.3 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() > 0.98


def test_accounts_with_identical_purchases_form_one_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        b_transactions=[
            make_b_transaction(custid, -5, day=date(2023, 5, 1)) for custid in range(3)
        ],
    )
    assert [
        row.segment for row in jobs.learn_customer_segments(spark, data_dir).collect()
    ] == [0, 0, 0]


@pytest.mark.parametrize(
    ("job", "known_part", "predicted", "upper"),
    [
        (jobs.learn_identity_match, "review_roles", "match_probability", 1),
        (jobs.learn_missing_income, "known_incomes", "predicted_income", math.inf),
        (jobs.learn_own_or_rent, "known_tenures", "own_probability", 1),
        (jobs.learn_future_spenders, "early_spenders", "pass_probability", 1),
    ],
)
def test_every_edge_case_row_gets_data_role_and_prediction(
    spark, awkward_data, job, known_part, predicted, upper
):
    rows = job(spark, awkward_data).collect()
    expected = run_sql_definition(awkward_data, known_part)
    assert to_multiset(row[: len(expected[0])] for row in rows) == to_multiset(expected)
    assert all(0 < row[predicted] < upper for row in rows)


@pytest.mark.parametrize(
    ("labels", "chance"), [([None], 0.5), ([1.0, 1.0, None], 0.75), ([0.0], 1 / 3)]
)
def test_constant_labels_produce_constant_model(spark, tmp_path, labels, chance):
    df = spark.createDataFrame(
        [(1.0, label) for label in labels], "feature double, label double"
    )
    LinearModel.fit(df, ["feature"], logistic=True).save(spark, str(tmp_path))
    assert df.select(LinearModel.load(spark, str(tmp_path)).prediction()).first()[
        0
    ] == pytest.approx(chance)
