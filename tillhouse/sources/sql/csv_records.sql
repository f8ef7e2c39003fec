-- The readable data lines of all files, whatever their names.
WITH split AS (
    SELECT object_key, line_no, cycle_no, cells FROM ${cells_of_lines} WHERE line_no <> 1
)
SELECT * FROM ${typed_cells}
