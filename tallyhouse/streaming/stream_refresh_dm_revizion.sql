-- uses: dm_revizion
FROM dm_revizion
