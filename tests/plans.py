"""Helpers for inspecting the shuffles in a physical plan."""

from reelwise.session import ADAPTIVE_EXECUTION_OPTION, session_options


def get_shuffle_columns(df):
    """Return the column names of each shuffle, with AQE disabled and only hinted tables broadcast."""
    options = {
        ADAPTIVE_EXECUTION_OPTION: "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_options(df.sparkSession, options):
        stack, shuffle_columns = [
            df.select("*")._jdf.queryExecution().executedPlan()
        ], []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        shuffle_columns += (
            [set(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
        )
    return shuffle_columns
