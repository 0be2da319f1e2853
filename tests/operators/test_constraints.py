from coverstar.operators.constraints import audit_key_constraints, extract_key_values
from tests.helpers import make_df, collect_sorted_rows


def test_audits_signed_keys_across_bitmap_word_boundaries(spark):
    def make_keys_df(*values):
        return make_df(
            spark, [(value, value) for value in values], "sound bigint, broken bigint"
        )

    audit_df = audit_key_constraints(
        extract_key_values(
            make_keys_df(-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1),
            owned=["sound"],
            used=["sound"],
        ),
        extract_key_values(make_keys_df(1, 1, 1, None, 63), owned=["broken"]),
        extract_key_values(
            make_keys_df(1, 65, 65, -1, None), owned=[], used=["broken"]
        ),
    )
    assert collect_sorted_rows(audit_df) == [("broken", 5, 3, 3), ("sound", 8, 0, 0)]
