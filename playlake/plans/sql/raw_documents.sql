-- The data files that hold a JSON object.
SELECT * FROM keyed_files WHERE is_data_file AND json_type(doc) = 'OBJECT'
