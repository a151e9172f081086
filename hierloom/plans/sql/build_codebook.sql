-- build_codebook
SELECT DISTINCT campo, codigo, descripcion FROM codebook
