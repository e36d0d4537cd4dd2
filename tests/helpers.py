import datetime as dt
from decimal import Decimal


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(df):
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def same_rows(df, relation):
    got = rows_of(df)
    want = sorted((tuple(norm(v) for v in row) for row in relation.fetchall()), key=repr)
    return got, want


def d(text):
    return Decimal(text)
