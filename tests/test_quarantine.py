"""What the review of set-aside files says, on made-up deliveries."""

from ratioflow.sources.quarantine import file_faults, nth_element, with_alike

NOTE = '{"claim_id": "C2",\n  "adjuster_note": "says \\"}\\" and {"}'
CSV = {
    "a/policies_1.csv": ["policy_id,agent_code", "P1,A"],
    "a/policies_2.csv": ["policy_id,issue_date", "P1,2020-01-01", "P2,2021-13-45", "P3"],
    "a/policies_3.csv": ["policy_id,agent_code", "P1"],
    "b/premium_payments_1.csv": ["policy_id,amount", "P1,5", ""],
    "b/premium_payments_2.csv": ["policy_id,amount", "P1,5"],
}
JSON = {
    "a/claims_1.json": '[{"claim_id": "C1"}, ' + NOTE + "]",
    "a/claims_2.json": '[{"paid_amount": 1},\n {"paid_amount": "x", "cause": "[{"}, {"paid_amount": "y"}]',
    "b/claims_3.json": '[{"claim_id": "C1"}',
    "b/claims_4.json": '{"claims": []}',
    "b/claims_5.json": "[]",
    "b/claims_6.json": '[{"claim_id": "C1"}, {"cause": {"x": [1, {}]}}]',
}


def test_elements_are_cut_out_as_spelled():
    assert nth_element(' [ {"a" : "],"} ,\n{"b":1.0}]', 0) == '{"a" : "],"}'
    assert nth_element(' [ {"a" : "],"} ,\n{"b":1.0}]', 1) == '{"b":1.0}'
