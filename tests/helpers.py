"""Small helpers shared by the tests."""
def make_df(spark, rows, ddl: str):
    """A small DataFrame from Python rows; decimal columns may be given as ints or floats."""
    import re
    from pyspark.sql import functions as F
    loose = re.sub(r"decimal\(\d+,\s*\d+\)", "double", ddl)
    df = spark.createDataFrame([tuple(float(x) if isinstance(x, int) and not isinstance(x, bool)
                                      and _is_dec(ddl, i) else x for i, x in enumerate(r))
                                for r in rows], loose)
    target = spark.createDataFrame([], ddl).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def _is_dec(ddl: str, index: int) -> bool:
    parts = [p.strip() for p in __import__("re").split(r",(?![^()]*\))", ddl)]
    return "decimal" in parts[index]
