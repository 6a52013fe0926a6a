import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        return str(ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts)
    if isinstance(v, datetime.date):
        return str(pd.Timestamp(v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row)), repr(row)


def rows(pdf: pd.DataFrame):
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)), key=_sort_key)


def same_rows(a, b, rel=1e-9) -> bool:
    """Row lists equal, floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True
