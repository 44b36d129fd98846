from barlake.cli import main

main()
