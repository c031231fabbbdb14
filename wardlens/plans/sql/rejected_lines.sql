-- uses: file_cells
SELECT DISTINCT folder, file_name, line_no, line_text FROM file_cells WHERE NOT good
