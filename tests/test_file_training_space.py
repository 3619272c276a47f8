from onwing.plans import training
from onwing.sources import split_files
from tests.support import list_checkpoint_files


def test_file_training_cleans_up_joined_input_checkpoint(spark, tmp_path):
    paths = tmp_path / "x.csv", tmp_path / "y.csv"
    paths[0].write_text(
        "reading_id,probe\n" + "".join(f"{n},{n / 7}\n" for n in range(40))
    )
    paths[1].write_text(
        "reading_id,rul\n" + "".join(f"{n},{2 * n}\n" for n in range(40))
    )
    checkpoint_files_before = list_checkpoint_files(spark)
    leaderboard_df = training.run_file_training(
        spark, *paths, str(tmp_path / "trained"), families=["ridge"], n_folds=0
    )
    assert list_checkpoint_files(spark) <= checkpoint_files_before
    assert (
        leaderboard_df.first().n_train
        == split_files.read_features_with_labels(spark, *paths).count()
        == 40
    )
