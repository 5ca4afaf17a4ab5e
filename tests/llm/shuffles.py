"""Read shuffle metrics from executed query plans."""


def count_rows_per_shuffle(df, column: str) -> list[int]:
    """Run ``df`` and count the rows written by each shuffle with ``column``. AQE must be off."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts
