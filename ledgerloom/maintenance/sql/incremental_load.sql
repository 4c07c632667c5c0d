SELECT * EXCLUDE (load_no) FROM loaded_facts
