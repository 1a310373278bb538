from vacantia.cli import main

main()
