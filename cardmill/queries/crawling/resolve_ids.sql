SELECT line_no, {{id_in(line)}} AS nm_id FROM id_lines
