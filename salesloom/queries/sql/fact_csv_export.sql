SELECT * EXCLUDE (excluded) FROM derived_facts
