SELECT * FROM typed_lines
