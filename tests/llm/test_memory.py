from reelwise.llm import memory


def test_release_is_noop_when_jvm_command_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr(memory, "TRIM_COMMAND", "noSuchCommand")
    assert not memory.release_freed_memory(spark)


def test_release_succeeds_when_jvm_command_is_supported(spark, monkeypatch):
    monkeypatch.setattr(memory, "TRIM_COMMAND", "vmVersion")
    assert memory.release_freed_memory(spark)


def test_memory_is_released_before_stage_runs(monkeypatch):
    release_calls = []
    monkeypatch.setattr(memory, "release_freed_memory", release_calls.append)
    stage = memory.after_releasing_memory(
        lambda spark, docs, sf_dir: (*release_calls, docs, sf_dir)
    )
    assert stage("session", "docs", sf_dir="corpus") == ("session", "docs", "corpus")
