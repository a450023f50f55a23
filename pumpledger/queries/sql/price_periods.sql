SELECT * EXCLUDE (build, owner) FROM history_builds WHERE build = 'full'
