SELECT * EXCLUDE (file_path) FROM (${loaded_song_files})
