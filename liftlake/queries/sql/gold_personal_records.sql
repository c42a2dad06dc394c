SELECT * FROM @personal_records(stored_sets)
