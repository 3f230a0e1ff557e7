"""Test the quality rules and the quadratic discriminant classifier."""

from pathlib import Path

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import to_sorted_tuples, assert_rows_equal, collect_by_key
from txrisk.errors import InvalidInputError
from txrisk.llm import discriminant, queries, rules
from txrisk.llm.queries_sql import BASE_RULE_METRICS_SQL
from txrisk.runtime import create_metadata_df

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def compute_metrics_with_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(BASE_RULE_METRICS_SQL).to_arrow_table()


def make_labels_df(spark, rows):
    return create_metadata_df(
        spark, [dict(zip(LABELS_SCHEMA, row)) for row in rows], LABELS_SCHEMA
    )


def mean_verdict_by_label(spark, data_dir, verdicts):
    labels = spark.read.parquet(str(Path(data_dir, "labels.parquet")))
    return dict(
        verdicts.join(labels, "doc_id").groupBy("quality").avg("verdict").collect()
    )


def test_query_matches_sql_metrics_and_keeps_high_quality_documents(spark, medium_dir):
    expected = compute_metrics_with_sql(
        queries.read_table(spark, medium_dir, "documents")
    )
    result = queries.rule_verdicts(spark, medium_dir)
    assert_rows_equal(result.select(*expected.column_names), to_sorted_tuples(expected))
    assert result.filter("base_failed AND kept").isEmpty()
    passed_base_rules = result.filter("NOT base_failed").selectExpr(
        "doc_id", "int(kept) AS verdict"
    )
    keep_rates = mean_verdict_by_label(spark, medium_dir, passed_base_rules)
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_edge_case_metrics_match_sql(spark):
    expected = compute_metrics_with_sql(documents(spark, EDGE_CASE_TEXTS)).drop(
        "base_failed"
    )
    rule_results = rules.evaluate_rules(make_dirty_documents(spark, EDGE_CASE_TEXTS))
    assert_rows_equal(
        rule_results.select(*expected.column_names), to_sorted_tuples(expected)
    )
    assert collect_by_key(rules.apply_policy(rule_results), "doc_id")[-1][
        "failed_rules"
    ] == ["too_few_words"]
    assert rules.evaluate_rules(documents(spark, {})).isEmpty()


def test_policies_and_ablations_are_computed_from_failure_bitmask(spark):
    failed_rules = [
        [],
        ["symbols"],
        ["symbols", "capitals"],
        ["digits"],
        ["digits", "word_length"],
    ]
    rows = [
        {
            "doc_id": doc_id,
            "n_words": 10**doc_id,
            "failures": rules.build_rule_mask(names),
        }
        for doc_id, names in enumerate(failed_rules)
    ]
    rule_results = create_metadata_df(spark, rows, dict.fromkeys(rows[0], "bigint"))
    assert_rows_equal(
        rules.apply_policy(rule_results).filter("kept").select("doc_id"), [(0,), (3,)]
    )
    assert_rows_equal(
        rules.compute_ablations(rule_results).filter("n_failed > 0"),
        [
            ("symbols", 2, 1, 1, 10, rules.build_rule_mask(["symbols"])),
            ("capitals", 1, 0, 0, 0, rules.build_rule_mask(["symbols", "capitals"])),
            ("digits", 2, 1, 1, 10_000, rules.build_rule_mask(["digits"])),
            (
                "word_length",
                1,
                0,
                1,
                10_000,
                rules.build_rule_mask(["digits", "word_length"]),
            ),
        ],
    )
    changes = rules.compare_policies(
        rule_results, rules.BASE_POLICY, rules.CURRENT_POLICY
    )
    assert_rows_equal(changes, [(True, True, 2, 1_001), (True, False, 3, 10_110)])
    with pytest.raises(InvalidInputError, match="Unknown quality rules: typo"):
        rules.apply_policy(rule_results, rules.Policy("3", ("typo",)))


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    assert [dtype for _, dtype in scores.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    held_out = scores.filter("held_out").selectExpr("doc_id", "predicted AS verdict")
    keep_rates = mean_verdict_by_label(spark, medium_dir, held_out)
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    texts = {
        doc_id: generate_text(doc_id, 30 + doc_id)
        + " buy!!" * (doc_id % 2 * doc_id // 9)
        for doc_id in range(60)
    }
    features = discriminant.extract_document_features(documents(spark, texts))
    base_labels = [(doc_id, 1 - doc_id % 2) for doc_id in texts]
    invalid_labels = [(58, 0), (59, 1), (3, None), (None, 1), (99, 0)]
    labels = make_labels_df(spark, [*base_labels, *base_labels[:9], *invalid_labels])
    model = discriminant.fit(features, labels, pooling=0, shrinkage=0.5)

    points = np.array(to_sorted_tuples(features))[:, 2:]
    shrinkage_target = np.diag(
        np.maximum(points[:58].var(axis=0), discriminant.MIN_VARIANCE)
    )
    densities = []
    for class_points in (points[1:58:2], points[0:58:2]):
        covariance = (np.cov(class_points.T, bias=True) + shrinkage_target) / 2
        deviations = points - class_points.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        densities.append(np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance)))
    assert_rows_equal(
        model.score(features),
        zip(texts, (densities[1] / sum(densities)).tolist()),
        1e-6,
    )


@pytest.mark.parametrize("stated, score", [([], 0.5), ([(10, 1), (11, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, stated, score):
    features = discriminant.extract_document_features(
        make_dirty_documents(spark, EDGE_CASE_TEXTS)
    )
    model = discriminant.fit(features, make_labels_df(spark, stated))
    expected = [
        (doc_id, 0.0 if doc_id in (-1, 0, 1) else score) for doc_id in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(model.score(features), expected)
