"""Mergeable HyperLogLog sketches for approximate distinct counts."""

# 2**14 registers give a standard error of 0.8%. Small groups use a sparse, nearly exact encoding.
LOG2_REGISTERS = 14


def distinct_sketch(value: str) -> str:
    """Aggregate the distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    hashed = f"CASE WHEN {value} IS NOT NULL THEN xxhash64({value}) END"
    return f"hll_sketch_agg({hashed}, {LOG2_REGISTERS})"
