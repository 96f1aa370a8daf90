"""Data sources: tables, workbooks, grids, stored files and generated samples."""
