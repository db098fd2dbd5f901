-- Body vectors as 32-bit floats.
SELECT row_id, body_vector::FLOAT[] AS vector_values FROM passages WHERE body_vector IS NOT NULL
