-- The present files that have an export path, parsed.
WITH all_parsed AS @parsed_uploads()
FROM @newest_upload(all_parsed, path)
