"""Small test cases with hand-computed expected results, to catch bugs shared by a query and its reference SQL."""
