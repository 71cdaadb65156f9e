SELECT * EXCLUDE (excluded) FROM derived_facts WHERE NOT excluded
