SELECT * FROM @title_suggestions()
