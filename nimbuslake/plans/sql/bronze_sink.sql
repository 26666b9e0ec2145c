SELECT capital, "date", regexp_replace(content, '[\r\n]', ' ', 'g') AS line FROM bronze_files
