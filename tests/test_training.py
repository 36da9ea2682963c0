"""The model comparison ranks all families, and its winner is the model that scoring loads."""

import pytest

from txguard.operators import tuning
from txguard.plans import training
from txguard.schema import MODEL_FAMILIES


def test_leaf_sizes_keep_their_share_of_the_rows():
    listed = tuning.FIXED_CANDIDATES["decision_tree"]
    assert tuning.fixed_candidates("decision_tree", tuning.FIXED_CANDIDATE_ROWS) == listed
    assert tuning.fixed_candidates("decision_tree", tuning.FIXED_CANDIDATE_ROWS // 10)[0]["min_samples_leaf"] == 40


def test_fit_rows_do_not_vouch_for_themselves(spark):
    lines = spark.createDataFrame(
        [(1, 0, "A", "M"), (2, 0, "B", "M"), (3, 0, "A", "N"), (4, 0, "C", "O"), (5, 1, "C", "M"), (6, 0, "B", "P")],
        "row_key long, isFraud int, nameOrig string, nameDest string")
    split = spark.createDataFrame(
        [(1, "fit", 9, 9), (2, "fit", 9, 9), (4, "test", 9, 9), (5, "fit", 9, 9), (6, "validation", 9, 9)],
        "row_key long, split string, orig_in_global_legit int, dest_in_global_legit int")
    flagged, registry = training.flags_from_fit_rows(lines, split)
    got = {r["row_key"]: (r["orig_in_global_legit"], r["dest_in_global_legit"]) for r in flagged.collect()}
    assert got == {1: (1, 1), 2: (0, 1), 4: (0, 0), 5: (0, 1), 6: (1, 0)}
    assert ("orig", "C") not in {tuple(r) for r in registry.collect()}


@pytest.fixture(scope="module")
def board(spark, tiny):
    return training.train_compare_models(spark, tiny, n_iter=1).collect()


def test_every_family_is_ranked_and_one_deployed(board):
    assert sorted(r["model"] for r in board) == sorted(MODEL_FAMILIES)
    assert [r["deployed"] for r in sorted(board, key=lambda r: r["rank"])] == [1, 0, 0, 0]


def test_scoring_loads_the_winner(spark, tiny, board):
    winner = min(board, key=lambda r: r["rank"])
    bundle = training.deployed_bundle(spark, tiny)
    assert (bundle.family, bundle.threshold) == (winner["model"], winner["threshold"])


def test_a_run_on_the_first_file_does_not_deploy(spark, tiny, monkeypatch):
    one = lambda family: monkeypatch.setattr(
        training, "_fixed_candidates", lambda split: [(family, 1, tuning.FIXED_CANDIDATES[family][0])])
    one("logistic_regression")
    training.train_fast_candidates(spark, tiny, first_file_only=False)
    one("decision_tree")
    training.train_fast_candidates(spark, tiny)
    assert training.deployed_bundle(spark, tiny).family == "logistic_regression"
    own = training.fast_training_dir(spark, tiny)
    assert training.deployed_bundle(spark, tiny, f"{own}/winner").family == "decision_tree"
    scored = {r["row_key"] for r in training.export_model_bundle(spark, tiny).collect()}
    assert scored == {r["row_key"] for r in training.split_dataset(spark, tiny).where("split = 'test'").collect()}
