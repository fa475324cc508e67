SELECT * FROM ${multi_turn_cases}
