FROM revised_facts
