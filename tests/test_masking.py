import re
from collections import Counter

from martlake.operators.masking import EMAIL
from martlake.plans import privacy
from martlake.plans.privacy import MASKED_COLUMNS


def test_mask_customer_profiles_laws(spark, sf001):
    original = spark.read.parquet(f"{sf001}/customer_profiles.parquet").select(*MASKED_COLUMNS)
    masked, audit = privacy.mask_profiles(spark, sf001)
    assert masked.schema == original.schema
    before = original.collect()
    after = masked.collect()
    assert len(before) == len(after)
    strategies = {r["column_name"]: r["strategy"] for r in audit.collect()}
    # shuffled ids: same multiset; rows are matched through the other columns
    sc = [c for c, s in strategies.items() if s == "shuffle"]
    for c in sc:
        assert Counter(r[c] for r in before) == Counter(r[c] for r in after)
    key = [c for c in MASKED_COLUMNS if c not in strategies]
    by_key = {tuple(r[c] for c in key): r for r in before}
    pairs = [(by_key[tuple(r[c] for c in key)], r) for r in after]
    for col, strategy in strategies.items():
        if strategy == "shuffle":
            continue
        same = sum(1 for o, m in pairs if o[col] is not None and o[col] == m[col])
        assert same <= 0.01 * len(pairs), col
        for o, m in pairs:
            assert (o[col] is None) == (m[col] is None), col
            if m[col] is None:
                continue
            if strategy == "tokenize":
                assert re.fullmatch(r"TOKEN_[0-9a-f]{8}", m[col])
            if strategy == "format_preserving":
                assert len(m[col]) == len(o[col])
                for a, b in zip(o[col], m[col]):
                    assert (a.isdigit() and b.isdigit()) or (a.isupper() and b.isupper()) or \
                        (a.islower() and b.islower()) or a == b
            if strategy == "synthetic" and col == "email":
                assert re.match(EMAIL, m[col])
            if strategy == "noise":
                years = [x[col].year for x, _ in pairs if x[col] is not None]
                assert min(years) - 1 <= m[col].year <= max(years) + 1
    # equal inputs give equal tokens
    tok = [c for c, s in strategies.items() if s == "tokenize"]
    for c in tok:
        seen = {}
        for o, m in pairs:
            if o[c] is not None:
                assert seen.setdefault(o[c], m[c]) == m[c]


def test_masking_is_repeatable(spark, sf001):
    a = sorted(map(tuple, privacy.mask_profiles(spark, sf001, seed="s1")[0].collect()), key=str)
    b = sorted(map(tuple, privacy.mask_profiles(spark, sf001, seed="s1")[0].collect()), key=str)
    assert a == b
