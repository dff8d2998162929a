"""Connected-component labelling in DuckDB SQL, using a recursive flood fill from every pixel."""


def label_regions_sql(pixels_sql: str, group_expr: str = "0") -> str:
    """Build SQL that labels each row of ``pixels_sql`` with its region's ``top_row`` and ``top_col``.

    Regions are computed separately for each value of ``group_expr``.
    """
    return f"""
    WITH RECURSIVE nodes AS (
        SELECT *, {group_expr} AS layer, row_number() OVER (ORDER BY layer, pixel_row, pixel_col) AS id FROM ({pixels_sql})),
    touches AS (
        SELECT a.id, b.id AS neighbour
        FROM (SELECT id, layer, pixel_row + unnest([-1, 0, 1]) AS near_row, pixel_col FROM nodes) a
        JOIN nodes b ON a.layer = b.layer AND near_row = b.pixel_row AND abs(a.pixel_col - b.pixel_col) <= 1),
    reached(id, origin) AS (
        SELECT id, id FROM nodes
        UNION SELECT neighbour, origin FROM reached JOIN touches USING (id) WHERE neighbour > origin)
    SELECT nodes.*, top.pixel_row AS top_row, top.pixel_col AS top_col
    FROM nodes JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
    JOIN nodes top ON top.id = origin"""
