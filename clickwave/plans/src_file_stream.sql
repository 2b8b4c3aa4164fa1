SELECT file_name, line_no, value FROM text_lines WHERE value IS NOT NULL
