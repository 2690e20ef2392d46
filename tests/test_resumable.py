import pytest

from basketweave.jobs.resumable import ResumableMining
from basketweave.sources.tables import create_literal_df
from tests.helpers import (
    SAMPLE_USER_BASKETS,
    brute_force_supports,
    inject_manifest_failure,
    get_file_mtimes,
    generate_basket_contents,
    collect_supports,
)


@pytest.fixture
def store(spark, tmp_path):
    def write_input(contents):
        rows = [(key, item) for key, items in contents.items() for item in items]
        df = create_literal_df(spark, rows, "basket STRING, thing STRING")
        df.write.parquet(f"{tmp_path}/input", mode="overwrite")

    return write_input


@pytest.fixture
def job(spark, tmp_path):
    """Provide a factory that creates a new job instance on each call to simulate an application restart."""
    input_path = f"{tmp_path}/input"
    work_dir = f"{tmp_path}/work"
    return lambda min_support: ResumableMining(
        spark, input_path, ["basket"], "thing", min_support, work_dir
    )


def test_resumes_after_every_step(store, job, tmp_path, either_limits):
    contents = generate_basket_contents(seed=15)
    store(contents)
    completed_steps = []
    while job(3).published() is None:
        completed_steps += job(3).run(max_steps=1)
    assert len(completed_steps) == len(set(completed_steps)) >= 4
    assert collect_supports(job(3).published()) == brute_force_supports(contents, 3)

    mtimes_before = get_file_mtimes(tmp_path)
    assert job(3).run() == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_resumes_after_mid_step_failure(store, job):
    store(SAMPLE_USER_BASKETS)
    with inject_manifest_failure("found-1"), pytest.raises(OSError):
        job(2).run()
    assert job(2).published() is None
    assert job(2).run() == ["found-1", "found-2", "itemsets"]
    assert collect_supports(job(2).published()) == brute_force_supports(
        SAMPLE_USER_BASKETS, 2
    )


def test_checkpoints_are_not_reused_when_parameters_or_input_change(store, job):
    store(SAMPLE_USER_BASKETS)
    job(4).run()
    assert job(4).published() is not None
    assert job(3).published() is None
    store({"1": "ab"})
    assert job(4).published() is None
    assert job(4).run(max_steps=1) == ["baskets"]
