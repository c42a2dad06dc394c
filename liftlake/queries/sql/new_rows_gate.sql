WITH files AS @exports()
SELECT * FROM @gate(files)
